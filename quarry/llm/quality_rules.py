"""Clean documents line by line and reject those that lose too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACES, WORD, computed, let, word_array, word_count

SYMBOLS = "#*$%&|<>"
# Signs that make up markup and decoration. Prose has few of them, while prices and percentages are plain prose.
MARKS = r"#*|<>{}\\^~=_"
# Hashes of recurring lines are looked up in this many short lists.
SHELVES = 1024


def line_fails(line: Column, recurring: Column) -> Column:
    """Whether a line is not prose: markup, shouting, strings of exclamations, a menu, or page furniture.

    Lines without a word never fail, as there is nothing to lose. Markup has more
    than three marks, and more than one for two words. Only letters with case can
    shout, so a line with letters of a script without case does not, even if it
    names something in capitals. Cherokee is mostly written in its upper case.
    Exclamations are three or more doubled signs, and more than one for five words.
    A menu has three or more items of three words at most on average. Furniture
    is found by its hash among the ``recurring`` lines.
    """
    words = F.regexp_count(line, F.lit(WORD))
    marks = F.length(line) - F.length(F.translate(line, MARKS, ""))
    shouting = (words >= 3) & ~F.rlike(line, F.lit(r"[\p{Ll}\p{Lo}\p{IsCherokee}]"))
    bangs = (F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("")))) / 2
    dividers = F.regexp_count(line, F.lit(r" [|»>·•] "))
    menu = (dividers >= 2) & (words - dividers <= 3 * (dividers + 1))
    known = F.array_contains(F.get(recurring, shelf(F.xxhash64(F.trim(line)))), F.xxhash64(F.trim(line)))
    exclaiming = (bangs >= 3) & (bangs * 5 > words)
    return (words > 0) & (((marks > 3) & (marks * 2 > words)) | shouting | exclaiming | menu | F.coalesce(known, F.lit(False)))


def shelf(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(SHELVES)).cast("int")


def recurring_lines(docs: DataFrame, text_col: str = "text", most_words: int = 30, share: float = 0.001, fewest: int = 20) -> Column:
    """Page furniture, learned from all documents: short lines that turn up in ever new surroundings.

    A line counts if the lines next to it are different ones in more than the given
    ``share`` of the documents, and in ``fewest`` at least. On either side most
    neighbours must be new, if there are any. Copies of a document repeat its lines
    too, but with the same neighbours; so do the lines of a quoted passage.

    Returns hashes of the lines in ``SHELVES`` lists, as a constant. By the
    share, their number is at most the mean number of lines in a document over ``share``.
    """
    lines = F.filter(F.transform(F.split(docs[text_col], "\n"), F.trim), lambda line: line != F.lit(""))
    numbered = docs.select(F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("line"), (F.regexp_count(line, F.lit(WORD)) <= most_words).alias("short"))).alias("lines"))
    placed = numbered.select(F.inline(F.transform("lines", lambda at, i: F.struct(
        at["line"].alias("line"), at["short"].alias("short"), F.get("lines", i - 1)["line"].alias("before"), F.get("lines", i + 1)["line"].alias("after")))))
    sides = placed.filter("short").select("line", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(side).alias("neighbour")) for side in ("before", "after")])))
    # A shuffled pair of line and neighbour tells how often it occurs, so that no task gathers a frequent line.
    pairs = sides.groupBy("line", "side", "neighbour").agg(F.count(F.lit(1)).alias("times"))
    sides = pairs.filter("neighbour is not null").groupBy("line", "side").agg(F.count(F.lit(1)).alias("neighbours"), F.sum("times").alias("times"))
    fresh = sides.groupBy("line").agg(F.max("neighbours").alias("neighbours"), F.bool_and(F.expr("2 * neighbours > times")).alias("new"))
    least = max(fewest, int(share * docs.count()))
    found = fresh.filter(F.col("new") & (F.col("neighbours") > least))
    shelves: list[list[int]] = [[] for _ in range(SHELVES)]
    for line, number in found.select("line", shelf(F.col("line"))).collect():
        shelves[number].append(line)
    return F.from_json(F.lit(str(shelves)), "array<array<bigint>>")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once, given an array column that is already computed.

    Windows are compared by hash. Sorted with their positions, equal windows
    are neighbours; the positions then say how many words they cover together.
    """
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    return F.coalesce(windows, F.array().cast("array<bigint>"))


def covered_words(windows: Column) -> Column:
    """Number of words under the windows that have an equal one elsewhere in ``windows``."""
    def twice(pairs: Column) -> Column:
        near = lambda k: F.get(pairs, k)["hash"]
        return F.transform(F.filter(pairs, lambda p, k: F.coalesce(p["hash"] == near(k - 1), F.lit(False)) | F.coalesce(p["hash"] == near(k + 1), F.lit(False))),
                           lambda p: p["at"])

    def spread(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - p, F.lit(3)))),
                           F.lit(0), lambda total, n: total + n)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    covered = let(pairs, lambda p: let(F.sort_array(twice(p)), spread))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                     most_repeated_pct: int = 50, most_lost_pct: int = 50) -> DataFrame:
    """Figures and verdict of every document, and its text without the failed lines.

    A document fails the base rules with fewer than ``min_words`` words, or with
    more than ``most_repeated_pct`` per cent of them in repeated three-word windows.
    It is rejected as well when its failed lines hold more than ``most_lost_pct``
    per cent of its words.

    The source row comes along as the struct ``document``, so that a filter needs no join.

    Null and empty texts have no words, so they fail. Repeated rows get equal
    verdicts, and an empty table gives an empty result.
    """
    text = F.col("text")
    recurring = recurring_lines(docs, text_col)
    rows = docs.select(F.struct("*").alias("document"), docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    split = rows.select("document", "doc_id", "text", word_array(text).alias("words"), F.split(text, "\n", -1).alias("lines"))
    parts = split.select("document", "doc_id", "text", F.size("words").cast("long").alias("n_words"),
                         repeated_words(F.col("words")).alias("windows"),
                         F.filter("lines", lambda line: F.rlike(line, F.lit(WORD))).alias("full_lines"),
                         F.filter("lines", lambda line: ~line_fails(line, recurring)).alias("good_lines"))
    figures = computed(parts, ["document", "doc_id", "n_words"], {
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"),
        "n_repeat_words": covered_words(F.col("windows")).cast("long"),
        "n_lost_words": F.col("n_words") - word_count(F.array_join("good_lines", "\n")),
        "clean_text": F.array_join("good_lines", "\n")})
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated_pct * F.col("n_words"))
    return (figures.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (100 * F.col("n_lost_words") <= most_lost_pct * F.col("n_words"))))

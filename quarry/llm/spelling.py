"""Group spelling variants: rare words that differ by one letter from a much more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.windows import number_rows, saved

LETTERS = "A-Za-zÀ-ÿ"


def word_runs(docs: DataFrame, min_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of ``min_length`` or more Latin letters, with A-Z in lower case."""
    lower = F.translate(docs[text_col], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(docs[id_col].alias("doc_id"), F.explode(runs).alias("word"))


def split_words(words: DataFrame) -> DataFrame:
    """Every way to cut a word in two, and every way to skip one letter: ``head``, ``tail`` and the ``skipped`` letter or null.

    ``first`` is false where the letter before is the same, as skipping either leaves the same word.
    """
    at = lambda i: F.substring("word", i + 1, F.lit(1))
    cut = F.transform(F.sequence(F.lit(0), F.length("word")), lambda i: F.struct(
        F.substring("word", F.lit(1), i).alias("head"), F.substring("word", i + 1, F.length("word")).alias("tail"),
        F.lit(None).cast("string").alias("skipped"), F.lit(True).alias("first")))
    skip = F.transform(F.sequence(F.lit(0), F.length("word") - 1), lambda i: F.struct(
        F.substring("word", F.lit(1), i).alias("head"), F.substring("word", i + 2, F.length("word")).alias("tail"),
        at(i).alias("skipped"), ((i == 0) | (at(i) != F.substring("word", F.greatest(i, F.lit(1)), F.lit(1)))).alias("first")))
    return words.select("word", "n", F.inline(F.concat(cut, skip)))


def trie_pairs(words: DataFrame) -> DataFrame:
    """The cuts of ``split_words`` with each head and tail replaced by the number of its trie node.

    Heads are the nodes of a trie of the words, tails those of a trie of the
    reversed words. Nodes near the roots belong to very many words; wrapping the
    join's key lets adaptive execution split them.
    """
    cuts = saved(split_words(words), "word-cuts")
    ends = lambda end: cuts.select(F.lit(end == "tail").alias("reversed"), F.col(end).alias("part")).distinct()
    nodes = saved(number_rows(ends("head").unionByName(ends("tail")), [], ["reversed", "part"], "node"), "trie-nodes")
    for end in ("head", "tail"):
        side = nodes.filter(F.col("reversed") == (end == "tail")).select(F.struct("part").alias("_key"), F.col("node").alias(f"{end}_node"))
        cuts = cuts.withColumn("_key", F.struct(F.col(end).alias("part"))).join(side, "_key").drop("_key", end)
    return cuts


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``word, n`` with a near word: how many there are, and the best one, most frequent and then first in order.

    Two words that skip a letter and have the same pair of nodes differ in that
    letter. A whole word with the pair of a skipping one lacks that letter. A pair
    has one whole word at most, and one skipping word per letter of the alphabet,
    so its words are few; each looks at the first two of them, not at all pairs.
    """
    best = F.struct((-F.col("n")).alias("order"), "word")
    of_pair = Window.partitionBy("head_node", "tail_node")
    whole = F.col("skipped").isNull()

    def others(chosen: Column) -> tuple[Column, Column]:
        """Number of chosen rows of the pair other than the row's own, and the best of them."""
        ranked = F.sort_array(F.collect_list(F.when(chosen, best)).over(of_pair))
        own = chosen.cast("int")
        return F.size(ranked) - own, F.when(chosen & (F.get(ranked, F.lit(0))["word"] == F.col("word")), F.get(ranked, F.lit(1))).otherwise(
            F.get(ranked, F.lit(0)))

    replaced, longer, shorter = others(~whole), others(~whole & F.col("first")), others(whole)
    pairs = trie_pairs(words).select(
        "word", F.when(whole, longer[0]).otherwise(replaced[0] + F.when(F.col("first"), shorter[0]).otherwise(0)).alias("n_near"),
        F.when(whole, longer[1]).otherwise(F.least(replaced[1], F.when(F.col("first"), shorter[1]))).alias("best"))
    return pairs.filter("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """The last word of each chain of ``word`` to ``root``; every round doubles the length that is followed."""
    while True:
        links = saved(links, "word-forms")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = links.join(further, "root", "left")
        if longer.filter("next is not null").isEmpty():
            return links
        links = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Relate every frequent enough word to the form that it is likely a misspelling of.

    ``occurrences`` has one row per ``word`` as it stands in a text. Words of
    ``min_length`` or more characters that occur ``min_count`` times or more are
    compared. Near words differ by exactly one inserted, deleted or replaced
    character. A word's ``form`` is its most frequent near word, the first in code
    point order of equals, if that is ``times`` as frequent; else null. ``root`` is
    the end of the chain of forms, or the word itself.

    Returns ``word, form, root, n, n_near, form_n``. Nulls and short words are left
    out. Counts are added up before any shuffle, so frequent words cost no more.
    An empty table gives an empty result.
    """
    counts = occurrences.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = saved(counts.filter(F.col("n") >= min_count), "vocabulary")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.word").alias("form"), (-F.col("best.order")).alias("form_n"))
    clear = F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))
    formed = saved(near.select("word", "n", "n_near", F.when(clear, F.col("form")).alias("form"), F.when(clear, F.col("form_n")).alias("form_n")), "near-words")
    roots = follow(formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

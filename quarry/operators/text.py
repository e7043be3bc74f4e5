"""Text operators over a column of lines: counts, rankings, corpus statistics, phrases.

Tokenising is a JVM-side regular expression producing an array, exploded
into one row per word; counting is a partially aggregated ``groupBy``, so a
very frequent word costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import LETTERS_DIGITS, WHITESPACE, regex_words
from quarry.operators.relational import top_k
from quarry.operators.windows import prefix_sum

SENTENCE_END = "[.!?]+"


def explode_words(df: DataFrame, words: Column, keep: Sequence[str] = (), name: str = "word") -> DataFrame:
    return df.select(*keep, F.explode(words).alias(name))


def count_words(df: DataFrame, words: Column, keep: Sequence[str] = (), name: str = "word",
                count: str = "occurrences") -> DataFrame:
    """Occurrences of each word (per ``keep`` group)."""
    return explode_words(df, words, keep, name).groupBy(*keep, name).agg(F.count(F.lit(1)).alias(count))


def top_words(df: DataFrame, words: Column, k: int, where: Column | None = None) -> DataFrame:
    """The k most frequent words, ties by word, with rank."""
    counts = count_words(df, words)
    if where is not None:
        counts = counts.filter(where)
    return top_k(counts, [F.desc("occurrences"), "word"], k).select("rank", "word", "occurrences")


def two_corpus_counts(df: DataFrame, words: Column, in_a: Column) -> DataFrame:
    """Per word, its count in corpus a and in corpus b, from one aggregation."""
    exploded = df.select(in_a.alias("_a"), F.explode(words).alias("word"))
    return exploded.groupBy("word").agg(
        F.count_if(F.col("_a")).alias("count_a"), F.count_if(~F.col("_a")).alias("count_b"))


def sentence_pieces(lines: DataFrame, doc: str, position: str, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """Sentences of each document whose lines, in ``position`` order, are joined with one space.

    Text is split at runs of ``.``, ``!`` or ``?``; a piece with at least one
    word is a sentence.  A run never spans a line break (the joining space
    interrupts it), so each line's pieces are found locally and the last piece
    of a line continues into the next line.  A piece's sentence id is the
    number of sentence ends before it in the document, from a skew-safe
    prefix sum.  Returns ``(doc, *keep, sentence, words)`` per sentence.
    """
    segments = lines.select(doc, position, *keep, F.split(F.col(text), SENTENCE_END, -1).alias("_segs"))
    ends = segments.withColumn("_ends", F.size("_segs") - 1)
    numbered = prefix_sum(ends, [doc], position, "_ends", "_before")
    pieces = numbered.select(doc, *keep, "_before", F.posexplode("_segs").alias("_pos", "_seg"))
    pieces = pieces.withColumn("sentence", F.col("_before") + F.col("_pos")).withColumn(
        "_words", F.size(regex_words(F.col("_seg"), LETTERS_DIGITS)))
    sentences = pieces.groupBy(doc, *keep, "sentence").agg(F.sum("_words").alias("words"))
    return sentences.filter(F.col("words") > 0)


def adjacent_pairs(words: Column) -> Column:
    """Array of (a, b) structs for adjacent elements of a word array."""
    n = F.size(words)
    return F.when(n >= 2, F.zip_with(F.slice(words, F.lit(1), n - 1), F.slice(words, F.lit(2), n - 1),
                                     lambda a, b: F.struct(a.alias("a"), b.alias("b"))))


def whitespace_split(text: Column) -> Column:
    return F.filter(F.split(text, WHITESPACE + "+", -1), lambda w: w != F.lit(""))


def lexicon_expand(words: DataFrame, lexicon: DataFrame, relation: str, word: str = "word") -> DataFrame:
    """Each word's related terms over all its senses from a lexical table ``(word, sense_id, relation, target)``.

    Returns per word the list of distinct targets, the raw count over senses
    (repeats included) and the distinct count; words absent from the lexicon
    get empty lists and zero counts.
    """
    rel = lexicon.filter(F.col("relation") == relation).select(F.col("word").alias(word), "sense_id", "target")
    joined = words.select(word).distinct().join(rel, word, "left")
    return joined.groupBy(word).agg(
        F.array_sort(F.collect_set("target")).alias("targets"),
        F.count("target").alias("raw_count"),
        F.count_distinct("target").alias("distinct_count"))

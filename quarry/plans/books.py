"""Text jobs over the lines of a book corpus (one row per line, several languages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import (
    ASCII_WORD,
    LETTERS_DIGITS,
    ascii_letter_words,
    cleaned_words,
    letter_words,
    regex_words,
    whitespace_words,
)
from quarry.operators import text as T
from quarry.operators.relational import lookup_join, top_k, top_k_per_group
from quarry.session import run_dir
from quarry.tables import read_table

# Stop words removed before counting English content words.
STOP_WORDS = [
    "the", "and", "of", "to", "a", "in", "that", "he", "was", "it", "his", "her", "with", "for", "as",
    "had", "not", "but", "at", "on", "she", "is", "they", "by", "be", "all",
]

# White space as both engines' regular expressions spell it.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_WS_DUCK = _WS.replace(r"\x{0B}", r"\x0B").replace(r"\x{1C}-\x{1F}", r"\x1C-\x1F")

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(value, '{_WS_DUCK}+')) AS word FROM book_lines)
WHERE word <> '' GROUP BY word
"""

WORD_TOTALS_SQL = f"""
WITH w AS (SELECT unnest(regexp_split_to_array(value, '{_WS_DUCK}+')) AS word FROM book_lines)
SELECT (SELECT count(*) FROM book_lines) AS total_lines,
       count(*) FILTER (WHERE word <> '') AS total_words,
       count(DISTINCT word) FILTER (WHERE word <> '') AS distinct_words
FROM w
"""

REGEX_MATCH_COUNTS_SQL = """
SELECT token, count(*) AS matches
FROM (SELECT unnest(regexp_extract_all(value, '[A-Za-z0-9_]+')) AS token FROM book_lines)
GROUP BY token
"""

_CLEAN_EN = f"""
SELECT book_id, unnest(regexp_split_to_array(regexp_replace(lower(value), '[^a-z0-9+\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]', '', 'g'), '{_WS_DUCK}+')) AS word
FROM book_lines WHERE lang = 'en'
"""
_STOP_SQL = ", ".join(f"'{w}'" for w in STOP_WORDS)

TOP_CONTENT_WORDS_SQL = f"""
WITH w AS ({_CLEAN_EN}), c AS (
  SELECT word, count(*) AS occurrences FROM w WHERE word <> '' AND word NOT IN ({_STOP_SQL}) GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM c ORDER BY rank LIMIT 30
"""

_TWO_CORPORA = f"""
WITH w AS ({_CLEAN_EN}), c AS (
  SELECT word, count(*) FILTER (WHERE book_id % 2 = 0) AS count_a, count(*) FILTER (WHERE book_id % 2 <> 0) AS count_b
  FROM w WHERE word <> '' AND word NOT IN ({_STOP_SQL}) GROUP BY word
)
"""

COMMON_WORDS_SQL = _TWO_CORPORA + """
SELECT CAST(row_number() OVER (ORDER BY count_a DESC, count_b DESC, word) AS INTEGER) AS rank, word, count_a, count_b
FROM c WHERE count_a > 0 AND count_b > 0 ORDER BY rank LIMIT 20
"""

EXCLUSIVE_WORDS_SQL = _TWO_CORPORA + """
SELECT word, CASE WHEN count_a > 0 THEN 'a' ELSE 'b' END AS corpus, greatest(count_a, count_b) AS occurrences
FROM c WHERE (count_a > 0) <> (count_b > 0)
"""

FREQUENT_PREFIXED_WORDS_SQL = """
SELECT word, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(lower(value), '[a-z]+')) AS word FROM book_lines)
WHERE word LIKE 'ma%' AND length(word) >= 5 GROUP BY word HAVING count(*) > 250
"""

_SENTENCES = r"""
WITH books AS (
  SELECT book_id, lang, string_agg(value, ' ' ORDER BY line_no) AS body FROM book_lines GROUP BY book_id, lang
), pieces AS (
  SELECT lang, unnest(regexp_split_to_array(body, '[.!?]+')) AS piece FROM books
), sentences AS (
  SELECT lang, len(regexp_extract_all(piece, '[\p{L}\p{Nd}]+')) AS words FROM pieces
)
"""

CORPUS_STATISTICS_SQL = _SENTENCES + r"""
, words AS (
  SELECT lang, unnest(regexp_extract_all(value, '[\p{L}\p{Nd}]+')) AS word FROM book_lines
), wc AS (
  SELECT lang, count(*) AS n_words, count(DISTINCT word) AS n_distinct FROM words GROUP BY lang
), chars AS (
  SELECT lang, sum(length(value)) AS n_chars FROM book_lines GROUP BY lang
), sc AS (
  SELECT lang, count(*) AS n_sentences FROM sentences WHERE words > 0 GROUP BY lang
)
SELECT wc.lang, wc.n_words, wc.n_distinct, sc.n_sentences, chars.n_chars / wc.n_words AS chars_per_word,
       wc.n_words / sc.n_sentences AS words_per_sentence
FROM wc JOIN chars USING (lang) JOIN sc USING (lang)
"""

SENTENCE_LENGTH_DISTRIBUTION_SQL = _SENTENCES + """
SELECT lang, CAST(words AS INTEGER) AS words_in_sentence, count(*) AS sentences
FROM sentences WHERE words > 0 GROUP BY lang, words
"""

TOP_LONG_WORDS_SQL = r"""
WITH w AS (SELECT unnest(regexp_extract_all(lower(value), '\p{L}+')) AS word FROM book_lines),
c AS (SELECT word, count(*) AS occurrences FROM w WHERE length(word) > 7 GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM c ORDER BY rank LIMIT 10
"""

LINE_TERM_FILTER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE contains(value, 'CHAPTER') OR contains(value, 'volume')) AS matching_lines,
       count(*) AS total_lines
FROM book_lines
"""

SHORT_LINE_FIRST_WORDS_SQL = """
SELECT book_id, line_no, split_part(value, ' ', 1) AS first_word, value FROM book_lines WHERE length(value) < 20
"""

DETECT_PHRASES_SQL = r"""
WITH t AS (
  SELECT row_number() OVER () AS line_id, regexp_extract_all(lower(value), '\p{L}+') AS w FROM book_lines
), uni AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(w) AS word FROM t) GROUP BY word
), pairs AS (
  SELECT w[i] AS word_a, w[i + 1] AS word_b FROM t, range(1, len(w)) r(i)
), pc AS (
  SELECT word_a, word_b, count(*) AS pair_count FROM pairs GROUP BY word_a, word_b
), total AS (SELECT sum(n) AS n_tokens FROM uni)
SELECT pc.word_a, pc.word_b, pc.pair_count,
       (pc.pair_count - 5) * total.n_tokens / (ua.n * ub.n) AS score, pc.word_a || '_' || pc.word_b AS phrase
FROM pc JOIN uni ua ON pc.word_a = ua.word JOIN uni ub ON pc.word_b = ub.word, total
WHERE ua.n >= 5 AND ub.n >= 5 AND (pc.pair_count - 5) * total.n_tokens / (ua.n * ub.n) > 100
"""


def book_lines(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "book_lines", columns or ["book_id", "line_no", "lang", "value"])


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each white-space separated word, case and punctuation kept."""
    lines = book_lines(spark, base_dir, ["value"])
    return T.count_words(lines, whitespace_words(F.col("value")))


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total lines, total words (a white-space word count) and distinct words."""
    lines = book_lines(spark, base_dir, ["value"])
    per_line = lines.agg(F.count(F.lit(1)).alias("total_lines"),
                         F.sum(F.size(whitespace_words(F.col("value")))).alias("total_words")).first()
    distinct = T.explode_words(lines, whitespace_words(F.col("value"))).select("word").distinct().count()
    return spark.createDataFrame(
        [(per_line["total_lines"], per_line["total_words"] or 0, distinct)],
        "total_lines bigint, total_words bigint, distinct_words bigint")


def regex_match_counts(spark: SparkSession, base_dir: str, pattern: str = ASCII_WORD) -> DataFrame:
    """Every non-overlapping match of a pattern, case-sensitive, counted like a distributed grep."""
    lines = book_lines(spark, base_dir, ["value"])
    return T.count_words(lines, regex_words(F.col("value"), pattern), name="token", count="matches")


def english_content_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, lower-cased English words minus the stop list, one row per occurrence."""
    lines = book_lines(spark, base_dir, ["book_id", "lang", "value"]).filter(F.col("lang") == "en")
    words = T.explode_words(lines, cleaned_words(F.col("value")), keep=["book_id"])
    return words.filter(~F.col("word").isin(STOP_WORDS))


def top_content_words(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    counts = english_content_words(spark, base_dir).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, [F.desc("occurrences"), "word"], k).select("rank", "word", "occurrences")


def _corpus_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    words = english_content_words(spark, base_dir)
    return words.groupBy("word").agg(F.count_if(F.col("book_id") % 2 == 0).alias("count_a"),
                                     F.count_if(F.col("book_id") % 2 != 0).alias("count_b"))


def common_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Words in both corpora (even and odd book ids) with both counts, ranked by corpus a."""
    both = _corpus_counts(spark, base_dir).filter((F.col("count_a") > 0) & (F.col("count_b") > 0))
    return top_k(both, [F.desc("count_a"), F.desc("count_b"), "word"], k).select("rank", "word", "count_a", "count_b")


def exclusive_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words found in exactly one of the two corpora, with that corpus and count."""
    counts = _corpus_counts(spark, base_dir)
    only = counts.filter((F.col("count_a") > 0) != (F.col("count_b") > 0))
    return only.select("word", F.when(F.col("count_a") > 0, "a").otherwise("b").alias("corpus"),
                       F.greatest("count_a", "count_b").alias("occurrences"))


def frequent_prefixed_words(spark: SparkSession, base_dir: str, prefix: str = "ma", min_length: int = 5,
                            above: int = 250) -> DataFrame:
    """Frequent long words with a prefix, from a word-frequency table written to the catalogue."""
    lines = book_lines(spark, base_dir, ["value"])
    freq = T.count_words(lines, ascii_letter_words(F.col("value")), count="freq")
    location = run_dir(spark, "word_frequencies")
    freq.write.mode("overwrite").option("path", location).saveAsTable("word_frequencies")
    table = spark.table("word_frequencies")
    return table.filter(F.col("word").startswith(prefix) & (F.length("word") >= min_length) & (F.col("freq") > above))


def sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = book_lines(spark, base_dir)
    return T.sentence_pieces(lines, "book_id", "line_no", "value", keep=["lang"])


def corpus_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language: words, distinct words, sentences, characters per word, words per sentence."""
    lines = book_lines(spark, base_dir, ["lang", "value"])
    words = T.explode_words(lines, regex_words(F.col("value"), LETTERS_DIGITS), keep=["lang"])
    word_stats = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")).groupBy("lang").agg(
        F.sum("n").alias("n_words"), F.count(F.lit(1)).alias("n_distinct"))
    chars = lines.groupBy("lang").agg(F.sum(F.length("value")).alias("n_chars"))
    sentence_stats = sentences(spark, base_dir).groupBy("lang").agg(F.count(F.lit(1)).alias("n_sentences"))
    # A language may have lines but no words; its counts are 0 and its ratios null.
    joined = chars.join(word_stats, "lang", "left").join(sentence_stats, "lang", "left").fillna(
        0, ["n_words", "n_distinct", "n_sentences"])
    ratio = lambda a, b: F.try_divide(F.nullif(F.col(a), F.lit(0)), F.col(b))
    return joined.select(
        "lang", F.col("n_words").cast("bigint").alias("n_words"), "n_distinct", "n_sentences",
        ratio("n_chars", "n_words").alias("chars_per_word"), ratio("n_words", "n_sentences").alias("words_per_sentence"))


def sentence_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of sentences of each length in words, per language."""
    return sentences(spark, base_dir).groupBy("lang", F.col("words").cast("int").alias("words_in_sentence")).agg(
        F.count(F.lit(1)).alias("sentences"))


def top_long_words(spark: SparkSession, base_dir: str, longer_than: int = 7, k: int = 10) -> DataFrame:
    lines = book_lines(spark, base_dir, ["value"])
    return T.top_words(lines, letter_words(F.col("value")), k, where=F.length("word") > longer_than)


def line_term_filter_count(spark: SparkSession, base_dir: str, terms: tuple[str, ...] = ("CHAPTER", "volume")) -> DataFrame:
    """Lines containing any term as a case-sensitive substring (each line once), and all lines."""
    lines = book_lines(spark, base_dir, ["value"])
    hit = F.lit(False)
    for term in terms:
        hit = hit | F.col("value").contains(term)
    return lines.agg(F.count_if(hit).alias("matching_lines"), F.count(F.lit(1)).alias("total_lines"))


def short_line_first_words(spark: SparkSession, base_dir: str, below: int = 20) -> DataFrame:
    """Lines shorter than ``below`` characters keyed by the text before their first space."""
    lines = book_lines(spark, base_dir, ["book_id", "line_no", "value"])
    return lines.filter(F.length("value") < below).select(
        "book_id", "line_no", F.substring_index("value", " ", 1).alias("first_word"), "value")


def detect_phrases(spark: SparkSession, base_dir: str, min_count: int = 5, threshold: float = 100.0) -> DataFrame:
    """Adjacent word pairs scored (count(ab) - min_count) x N / (count(a) x count(b)) above a threshold."""
    lines = book_lines(spark, base_dir, ["value"]).select(letter_words(F.col("value")).alias("w"))
    unigrams = lines.select(F.explode("w").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    unigrams = unigrams.persist()
    n_tokens = unigrams.agg(F.sum("n")).first()[0] or 0
    frequent = unigrams.filter(F.col("n") >= min_count)
    pairs = lines.select(F.explode(T.adjacent_pairs(F.col("w"))).alias("p")).select(
        F.col("p.a").alias("word_a"), F.col("p.b").alias("word_b"))
    pair_counts = pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("pair_count"))
    a = frequent.select(F.col("word").alias("word_a"), F.col("n").alias("n_a"))
    b = frequent.select(F.col("word").alias("word_b"), F.col("n").alias("n_b"))
    scored = lookup_join(lookup_join(pair_counts, a, "word_a"), b, "word_b").withColumn(
        "score", (F.col("pair_count") - F.lit(min_count)) * F.lit(float(n_tokens)) / (F.col("n_a") * F.col("n_b")))
    return scored.filter(F.col("score") > threshold).select(
        "word_a", "word_b", "pair_count", "score", F.concat_ws("_", "word_a", "word_b").alias("phrase"))


BOOK_KEY_WORDS_SQL = r"""
WITH words AS (
  SELECT book_id, lang, unnest(regexp_extract_all(lower(value), '\p{L}+')) AS word FROM book_lines
), counts AS (SELECT book_id, lang, word, count(*) AS occurrences FROM words GROUP BY ALL),
books AS (SELECT lang, count(DISTINCT book_id) AS n FROM book_lines GROUP BY lang),
held AS (SELECT lang, word, count(*) AS d FROM counts GROUP BY ALL),
scored AS (
  SELECT book_id, lang, word, occurrences, round(occurrences * ln(n / d), 6) AS score
  FROM counts JOIN books USING (lang) JOIN held USING (lang, word)
)
SELECT book_id, lang, CAST(row_number() OVER w AS INTEGER) AS rank, word, occurrences, score
FROM scored WHERE score > 0 WINDOW w AS (PARTITION BY book_id, lang ORDER BY score DESC, word) QUALIFY rank <= 10
"""


def book_key_words(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set a book apart: often in it, and in few other books of its language."""
    lines = read_table(spark, base_dir, "book_lines", ["book_id", "lang", "value"])
    counts = lines.select("book_id", "lang", F.explode(letter_words(F.col("value"))).alias("word")).groupBy(
        "book_id", "lang", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    books = lines.groupBy("lang").agg(F.count_distinct("book_id").alias("n"))
    held = counts.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("d"))
    score = F.round(F.col("occurrences") * F.log(F.col("n") / F.col("d")), 6)
    scored = counts.join(held, ["lang", "word"]).join(books, "lang").withColumn("score", score).filter("score > 0")
    top = top_k_per_group(scored, ["book_id", "lang"], [F.desc("score"), "word"], k)
    return top.select("book_id", "lang", "rank", "word", "occurrences", "score")


LEXICON_EXPAND_SQL = r"""
WITH words AS (SELECT DISTINCT unnest(regexp_extract_all(lower(value), '\p{L}+')) AS word FROM book_lines WHERE lang = 'en'),
related AS (
  SELECT DISTINCT lower(word) AS word, sense_id, lower(target) AS target FROM lexicon
  WHERE relation = 'synonym' AND lower(word) <> lower(target)
)
SELECT word, coalesce(list(DISTINCT target ORDER BY target) FILTER (WHERE target IS NOT NULL), []) AS targets,
       count(target) AS raw_count, count(DISTINCT target) AS distinct_count
FROM words LEFT JOIN related USING (word) GROUP BY word
"""


def lexicon_expand(spark: SparkSession, base_dir: str, relation: str = "synonym") -> DataFrame:
    """Terms related to each word of the English books over all its senses, the word itself left out; case doesn't matter."""
    lines = read_table(spark, base_dir, "book_lines", ["lang", "value"]).filter("lang = 'en'")
    words = lines.select(F.explode(letter_words(F.col("value"))).alias("word"))
    lexicon = read_table(spark, base_dir, "lexicon", ["word", "sense_id", "relation", "target"]).select(
        F.lower("word").alias("word"), "sense_id", "relation", F.lower("target").alias("target"))
    return T.lexicon_expand(words, lexicon.filter("word <> target").distinct(), relation)

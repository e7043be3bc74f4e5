"""Jobs over documents, web pages and the book corpus that build text features and models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import WHITESPACE, letter_words, lower_whitespace_words, whitespace_words
from quarry.operators import ml as M
from quarry.operators.word_vectors import association_weights, word_vectors
from quarry.session import run_dir
from quarry.tables import read_table

# The first <p> element (any case, attributes allowed) up to the next closing tag.
FIRST_PARAGRAPH = r"(?is)<p(?:\s[^>]*)?>(.*?)</p\s*>"
TAG = r"<[^>]*>"

PAGE_STOP_WORDS_SQL = r"""
WITH p AS (
  SELECT page_id, regexp_extract(html, '(?is)<p(?:\s[^>]*)?>(.*?)</p\s*>', 1) AS para
  FROM pages WHERE html IS NOT NULL AND regexp_matches(html, '(?is)<p(?:\s[^>]*)?>(.*?)</p\s*>')
), w AS (
  SELECT DISTINCT page_id, lower(word) AS word
  FROM (SELECT page_id, unnest(regexp_split_to_array(regexp_replace(para, '<[^>]*>', '', 'g'),
        '[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM p)
  WHERE word <> ''
)
SELECT word, count(*) AS pages FROM w GROUP BY word
"""


def document_hashed_term_counts(spark: SparkSession, base_dir: str, buckets: int = 100) -> DataFrame:
    """Term counts of each document hashed into a fixed number of buckets (a hash of the token alone)."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).filter(F.col("text").isNotNull())
    tokens = docs.select("doc_id", lower_whitespace_words(F.col("text")).alias("tokens"))
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(tokens)
    return tf.select("doc_id", F.size("tokens").cast("bigint").alias("n_tokens"), vector_to_array("tf").alias("tf"))


def text_label_classifier(spark: SparkSession, base_dir: str, buckets: int = 4096) -> DataFrame:
    """Tokens, hashed term counts and logistic regression, fitted on training documents and saved.

    Held-out documents (doc_id mod 5 = 0) are scored; the exact ROC and PR
    areas of those probabilities are written as a report.
    """
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"]).filter(F.col("text").isNotNull())
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"]).filter(F.col("toxic").isNotNull())
    rows = docs.join(labels, "doc_id").select("doc_id", "text", F.col("toxic").cast("double").alias("label"))
    test_rows = F.col("doc_id") % 5 == 0
    train, test = rows.filter(~test_rows), rows.filter(test_rows)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=WHITESPACE + "+",
                       gaps=True, toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=buckets),
        LogisticRegression(maxIter=100, regParam=0.01)])
    model = pipeline.fit(train.cache())
    out = run_dir(spark, "text_classifier")
    model.write().overwrite().save(f"{out}/model")
    scored = model.transform(test).select(
        "doc_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"))
    scored = scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))
    M.write_report(spark, M.binary_areas(scored.withColumn("label", F.col("label").cast("double")), "label", "probability"),
                   f"{out}/test_areas")
    train.unpersist()
    return scored


def train_word_vectors(spark: SparkSession, base_dir: str, size: int = 100, window: int = 5, min_count: int = 5) -> DataFrame:
    """Word vectors over lines of lower-cased letter tokens; the model's parts and the vector table are saved."""
    lines = read_table(spark, base_dir, "book_lines", ["value"]).select(letter_words(F.col("value")).alias("tokens"))
    out = run_dir(spark, "word_vectors")
    weights = association_weights(lines, "tokens", window, min_count)
    weights.write.parquet(f"{out}/model")
    word_vectors(spark.read.parquet(f"{out}/model"), size).write.parquet(f"{out}/vectors")
    return spark.read.parquet(f"{out}/vectors")


def page_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct words of each page's first paragraph, with the number of pages using each."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "html"]).filter(
        F.col("html").isNotNull() & F.col("html").rlike(FIRST_PARAGRAPH))
    para = F.regexp_replace(F.regexp_extract("html", FIRST_PARAGRAPH, 1), TAG, "")
    words = pages.select("page_id", F.explode(whitespace_words(para)).alias("word")).select(
        "page_id", F.lower("word").alias("word")).distinct()
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("pages"))

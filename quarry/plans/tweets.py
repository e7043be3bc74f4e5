"""Jobs over raw JSON lines of short posts: typed ingestion and nested-field reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import computed_once
from quarry.operators.json_profile import json_profile
from quarry.operators.relational import first_per_group, top_k
from quarry.operators.udfs import register_text_length
from quarry.session import run_dir, use_utc
from quarry.sources.files import write_checked
from quarry.tables import read_table

# Declared post schema; the corrupt-record column catches lines that fail to parse or bind.
POST_SCHEMA = (
    "id bigint, createdAt string, text string, retweetCount bigint, "
    "user struct<id: bigint, name: string, favouritesCount: bigint>, lang string, _corrupt_record string"
)
# A date and time with its zone; Spark reads any number of fraction digits.
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowNumericLeadingZeros": "false",
}

_BOUND_SQL = r"""
WITH j AS (
  SELECT received_at, line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS doc FROM tweet_json
), bound AS (
  SELECT * FROM j
  WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
    AND json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
    AND coalesce(json_type(doc, '$.user') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(doc, '$.retweetCount') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(doc, '$.user.favouritesCount') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(doc, '$.user.id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(doc, '$.text') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(doc, '$.lang') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(doc, '$.user.name') IN ('VARCHAR', 'NULL'), true)
    AND (json_type(doc, '$.createdAt') IS NULL OR json_type(doc, '$.createdAt') = 'NULL'
         OR try_strptime(json_extract_string(doc, '$.createdAt'), '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)
), posts AS (
  SELECT received_at, doc, CAST(json_extract(doc, '$.id') AS BIGINT) AS id,
         CAST(try_strptime(json_extract_string(doc, '$.createdAt'), '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS created_at,
         json_extract_string(doc, '$.text') AS text,
         CAST(json_extract(doc, '$.retweetCount') AS BIGINT) AS retweet_count,
         CASE WHEN json_type(doc, '$.user') = 'OBJECT' THEN CAST(json_extract(doc, '$.user.id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(doc, '$.user') = 'OBJECT' THEN json_extract_string(doc, '$.user.name') END AS user_name,
         CASE WHEN json_type(doc, '$.user') = 'OBJECT' THEN CAST(json_extract(doc, '$.user.favouritesCount') AS BIGINT) END AS favourites_count,
         json_extract_string(doc, '$.lang') AS lang
  FROM bound
)
"""

TWEET_USER_TOTALS_SQL = _BOUND_SQL + """
, once AS (SELECT DISTINCT ON (id) * FROM posts ORDER BY id, received_at)
SELECT user_id, count(*) AS posts, CAST(coalesce(sum(retweet_count), 0) AS BIGINT) AS retweets,
       max(favourites_count) AS max_favourites
FROM once WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOP_RETWEETED_SQL = _BOUND_SQL + """
, once AS (SELECT DISTINCT ON (id) * FROM posts WHERE retweet_count IS NOT NULL ORDER BY id, received_at)
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, id) AS INTEGER) AS rank, id, retweet_count, text
FROM once ORDER BY rank LIMIT 10
"""

TWEET_TEXT_LENGTH_SQL = _BOUND_SQL + """
SELECT id, CAST(length(text) AS INTEGER) AS text_length FROM posts
"""

TWEET_JSON_FIELDS_SQL = _BOUND_SQL + """
SELECT id, json_exists(doc, '$.geo') AS has_geo, user_name, lang FROM posts
"""


def tweet_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "tweet_json", ["received_at", "line"])


def bind_posts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse JSON lines with the declared schema; ``_bound`` tells whether a line bound.

    A line binds when it is one JSON object with an integer ``id`` and every
    present field of the declared type; unknown fields are ignored.
    """
    parsed = F.from_json(F.col(line), POST_SCHEMA, JSON_OPTIONS)
    p = computed_once(lines, parsed, "_p")
    # In brackets, one object is an array of one element; anything after the object makes it invalid or longer.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(line), F.lit("]"))) == 1
    is_object = F.col(line).rlike(r"^\s*\{") & alone
    bound = is_object & F.col("_p").isNotNull() & F.col("_p._corrupt_record").isNull() & F.col("_p.id").isNotNull()
    told = F.col("_p.createdAt")
    timely = told.isNull() | (F.rlike(told, F.lit(INSTANT)) & told.try_cast("timestamp").isNotNull())
    return p.withColumn("_bound", F.coalesce(bound & timely, F.lit(False)))


POST_COLUMNS = ["id", "created_at", "text", "retweet_count", "user", "lang"]


def typed_posts(bound: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    user = F.when(F.col("_p.user").isNotNull(), F.struct(
        F.col("_p.user.id").alias("id"), F.col("_p.user.name").alias("name"),
        F.col("_p.user.favouritesCount").alias("favourites_count")))
    return bound.select(
        *keep, F.col("_p.id").alias("id"), F.col("_p.createdAt").try_cast("timestamp").alias("created_at"), F.col("_p.text").alias("text"),
        F.col("_p.retweetCount").alias("retweet_count"), user.alias("user"), F.col("_p.lang").alias("lang"))


def posts(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return typed_posts(bind_posts(tweet_lines(spark, base_dir)).filter("_bound"), keep)


def tweet_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed nested posts; lines that fail to parse or bind are counted and set aside."""
    checked = typed_posts(bind_posts(tweet_lines(spark, base_dir)), ("received_at", "line", F.col("_bound").alias("valid")))
    return write_checked(checked, POST_COLUMNS, ["received_at", "line"], run_dir(spark, "tweet_ingest"))[0]


def unique_posts(spark: SparkSession, base_dir: str, present: str) -> DataFrame:
    """Each post id once: its first received line among those where ``present`` isn't null."""
    told = posts(spark, base_dir, keep=("received_at",)).filter(F.col(present).isNotNull())
    return first_per_group(told, ["id"], ["received_at"])


def tweet_user_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: distinct posts, summed retweets and the largest favourites count."""
    once = unique_posts(spark, base_dir, "user.id")
    return once.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint").alias("retweets"),
        F.max("user.favourites_count").alias("max_favourites"))


def top_retweeted(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    once = unique_posts(spark, base_dir, "retweet_count")
    return top_k(once, [F.desc("retweet_count"), "id"], k).select("rank", "id", "retweet_count", "text")


def tweet_text_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text length through a function registered for SQL and called from a SQL query."""
    register_text_length(spark, "text_length")
    posts(spark, base_dir).createOrReplaceTempView("posts")
    return spark.sql("SELECT id, text_length(text) AS text_length FROM posts")


def tweet_json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Single fields read from the raw JSON: presence of a top-level ``geo`` key, user name, language."""
    checked = bind_posts(tweet_lines(spark, base_dir)).filter("_bound")
    keys = F.json_object_keys(F.col("line"))
    return checked.select(F.col("_p.id").alias("id"), F.coalesce(F.array_contains(keys, "geo"), F.lit(False)).alias("has_geo"),
                          F.col("_p.user.name").alias("user_name"), F.col("_p.lang").alias("lang"))


def tweet_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field path found in the posts, with its types and how many posts hold each; other lines are stored as a count."""
    out = run_dir(spark, "tweet_field_profile")
    json_profile(tweet_lines(spark, base_dir), "line").write.parquet(out)
    return spark.read.parquet(out).filter("path is not null")

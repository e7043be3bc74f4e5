"""Jobs over the write log of a keyed person table (a phone book)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import keyed as K
from quarry.operators.relational import intersect_by_key
from quarry.session import run_dir, use_utc
from quarry.sources import fs
from quarry.tables import read_table

PERSON_COLUMNS = ["first_name", "last_name", "city", "cell1", "cell2", "cell3"]
ORDER = ["written_at", "write_id"]
STAMP_TYPE = "struct<written_at:timestamp,write_id:bigint>"
# Files that one day's part may have at most.
PARTS_PER_DAY = 4

PHONEBOOK_CURRENT_SQL = """
WITH w AS (SELECT DISTINCT ON (write_id) * FROM phone_writes ORDER BY write_id),
s AS (
  SELECT person_id, written_at, write_id,
""" + ",\n".join(
    f"    CASE WHEN kind = 'insert' OR list_contains(set_columns, '{c}') THEN 1 ELSE 0 END AS s_{c}, {c}"
    for c in PERSON_COLUMNS) + """
  FROM w
)
SELECT person_id,
""" + ",\n".join(
    f"  arg_max_null({c}, (written_at, write_id)) FILTER (WHERE s_{c} = 1) AS {c}" for c in PERSON_COLUMNS) + """,
  max(written_at) AS last_written_at
FROM s GROUP BY person_id
"""

PHONEBOOK_DAILY_MERGE_SQL = PHONEBOOK_CURRENT_SQL

PHONEBOOK_LOOKUP_SQL = """
WITH cur AS (""" + PHONEBOOK_CURRENT_SQL + """)
SELECT person_id, first_name, city FROM cur
WHERE person_id IN (SELECT person_id FROM phone_writes
                    WHERE written_at >= TIMESTAMP '2026-06-01' AND written_at < TIMESTAMP '2026-07-01')
"""

PHONE_WRITES_INTERSECT_SQL = """
WITH l AS (SELECT * FROM phone_writes WHERE written_at >= TIMESTAMP '2026-01-01' AND written_at < TIMESTAMP '2026-02-01'),
r AS (SELECT * FROM phone_writes WHERE written_at >= TIMESTAMP '2026-06-01' AND written_at < TIMESTAMP '2026-07-01')
SELECT 'jan' AS month, write_id, person_id, written_at, kind FROM l WHERE person_id IN (SELECT person_id FROM r)
UNION ALL
SELECT 'jun', write_id, person_id, written_at, kind FROM r WHERE person_id IN (SELECT person_id FROM l)
"""


def phone_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "phone_writes",
                      ["write_id", "person_id", "written_at", "kind", "set_columns", *PERSON_COLUMNS])


def phonebook_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current person table after all inserts and updates, applied per person in write order.

    A write delivered twice has the same id and row, so counting it once or
    twice gives the same latest values: no separate de-duplication pass.
    """
    return K.current_table(phone_writes(spark, base_dir), "person_id", PERSON_COLUMNS, ORDER)


def _month(df: DataFrame, year: int, month: int) -> DataFrame:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return df.filter((F.col("written_at") >= F.lit(start)) & (F.col("written_at") < F.lit(end)))


def phonebook_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current first name and city of the persons written in June 2026."""
    keys = _month(phone_writes(spark, base_dir), 2026, 6).select("person_id").distinct()
    current = phonebook_current(spark, base_dir)
    return current.join(keys, "person_id", "left_semi").select("person_id", "first_name", "city")


def phone_writes_intersect(spark: SparkSession, base_dir: str) -> DataFrame:
    """January and June writes of persons written in both months: m + n rows per person."""
    writes = phone_writes(spark, base_dir).select("write_id", "person_id", "written_at", "kind")
    jan = _month(writes, 2026, 1).withColumn("month", F.lit("jan"))
    jun = _month(writes, 2026, 6).withColumn("month", F.lit("jun"))
    return intersect_by_key(jan, jun, "person_id").select("month", "write_id", "person_id", "written_at", "kind")


class DailyMerge:
    """A stored keyed table made of one part per day, which holds what that day's writes set.

    Reading folds the parts of all merged days, so days may arrive in any
    order. A day counts once its marker ``merged_days/<day>`` exists and is then
    never merged again; a run stopped before that writes the same part anew.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def merged_days(self) -> list[str]:
        return fs.list_names(self.spark, f"{self.folder}/merged_days")

    def merge(self, writes: DataFrame, most_days: int | None = None) -> list[str]:
        """Merge the days of ``writes`` that are new, or the first ``most_days`` of them, in one job; returns them."""
        day = F.to_date("written_at")
        days = [row.day.isoformat() for row in writes.select(day.alias("day")).distinct().orderBy("day").collect()]
        merged = set(self.merged_days())
        new = [name for name in days if name not in merged][:most_days]
        if new:
            setters = K.column_setters(writes.filter(day.cast("string").isin(new)), "person_id", PERSON_COLUMNS, ORDER)
            parts = K.fold_setters(setters.withColumn("day", F.to_date("_last")), ["person_id", "day"], PERSON_COLUMNS)
            parts.repartition("day", F.pmod(F.xxhash64("person_id"), F.lit(PARTS_PER_DAY))).write.partitionBy("day").option(
                "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{self.folder}/days")
        for name in new:
            fs.write_marker(self.spark, f"{self.folder}/merged_days/{name}", name)
        return new

    def current(self) -> DataFrame:
        columns = [f"{c} string, _at_{c} {STAMP_TYPE}" for c in PERSON_COLUMNS]
        schema = ", ".join(["person_id bigint", "_last timestamp", *columns, "day date"])
        merged = self.merged_days()
        if merged:
            parts = self.spark.read.schema(schema).parquet(f"{self.folder}/days").filter(F.col("day").cast("string").isin(merged))
        else:
            parts = self.spark.createDataFrame([], schema)
        return K.present(K.fold_setters(parts, "person_id", PERSON_COLUMNS), "person_id", PERSON_COLUMNS)


def phonebook_daily_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge each calendar day's writes into a stored table; a day that is merged already changes nothing."""
    book = DailyMerge(spark, run_dir(spark, "phonebook"))
    book.merge(phone_writes(spark, base_dir))
    return book.current()


PHONEBOOK_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT ON (write_id) * FROM phone_writes ORDER BY write_id)
SELECT a.write_id, a.person_id, CAST(count(*) AS INTEGER) AS version,
""" + ",\n".join(
    f"  arg_max_null(b.{c}, (b.written_at, b.write_id)) FILTER (WHERE b.kind = 'insert' OR list_contains(b.set_columns, '{c}')) AS {c}"
    for c in PERSON_COLUMNS) + """,
  a.written_at AS valid_from,
  (SELECT min(n.written_at) FROM w n WHERE n.person_id = a.person_id AND (n.written_at, n.write_id) > (a.written_at, a.write_id)) AS valid_to
FROM w a JOIN w b ON a.person_id = b.person_id AND (b.written_at, b.write_id) <= (a.written_at, a.write_id)
GROUP BY a.write_id, a.person_id, a.written_at
"""


def phonebook_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each person's row, with the time from which and until which it held."""
    return K.versions(phone_writes(spark, base_dir).dropDuplicates(["write_id"]), "person_id", PERSON_COLUMNS, ORDER)


PHONEBOOK_CHANGE_LOG_SQL = """
WITH w AS (SELECT DISTINCT ON (write_id) * FROM phone_writes ORDER BY write_id),
s AS (
""" + " UNION ALL\n".join(
    f"  SELECT write_id, person_id, written_at, '{c}' AS column_name, {c} AS new_value FROM w WHERE kind = 'insert' OR list_contains(set_columns, '{c}')"
    for c in PERSON_COLUMNS) + """
), b AS (SELECT *, lag(new_value) OVER (PARTITION BY person_id, column_name ORDER BY written_at, write_id) AS old_value FROM s)
SELECT write_id, person_id, written_at, column_name, old_value, new_value FROM b WHERE old_value IS DISTINCT FROM new_value
"""


@F.udtf(returnType="column_name string, new_value string")
class SetValues:
    """One row for each column that a write sets, with the value it sets."""

    def eval(self, kind: str, set_columns: list[str], values: Row) -> Iterator[tuple[str, str | None]]:
        for column in PERSON_COLUMNS:
            if kind == "insert" or column in (set_columns or ()):
                yield column, values[column]


def phonebook_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every single value that a write really changed, with the value before and after.

    A table function turns a write into one row per column that it sets. The
    value before is that of the person's last write to the column. A write
    delivered twice finds its own value there, so the second one changes nothing.
    """
    spark.udtf.register("set_values", SetValues)
    writes = phone_writes(spark, base_dir).select(
        "write_id", "person_id", "written_at", "kind", "set_columns", F.struct(*PERSON_COLUMNS).alias("person"))
    values = spark.sql("""
        SELECT write_id, person_id, written_at, column_name, new_value
        FROM {writes} AS writes, LATERAL set_values(writes.kind, writes.set_columns, writes.person)""", writes=writes)
    earlier = Window.partitionBy("person_id", "column_name").orderBy(*ORDER)
    return (values.withColumn("old_value", F.lag("new_value").over(earlier))
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("write_id", "person_id", "written_at", "column_name", "old_value", "new_value"))

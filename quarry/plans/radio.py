"""Jobs over a radio contact log: call-sign validation, country lookup, distances."""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.geodesy import ellipsoid_distance
from quarry.operators.relational import quality_gate, remove_outliers
from quarry.operators.udfs import enrich_partitions, pipe_rows
from quarry.session import run_dir
from quarry.functions.text import WHITESPACE
from quarry.sources import files as io
from quarry.tables import read_table

# A call sign: optional digit, 1-2 letters, 1-4 digits, 1-3 letters.
CALLSIGN_PATTERN = r"^[0-9]?[A-Za-z]{1,2}[0-9]{1,4}[A-Za-z]{1,3}\z"
BLANK_PATTERN = "^" + WHITESPACE + r"*\z"
COORDINATES = {"contactlat": 90.0, "contactlong": 180.0, "mylat": 90.0, "mylong": 180.0}

_VALID_SQL = "regexp_full_match(callsign, '[0-9]?[A-Za-z]{1,2}[0-9]{1,4}[A-Za-z]{1,3}')"
_BLANK_SQL = r"regexp_full_match(callsign, '[\t\n\x0B\f\r ]*')"

CALLSIGN_CONTACT_COUNTS_SQL = f"""
WITH audit AS (
  SELECT count(*) FILTER (WHERE {_VALID_SQL}) AS valid,
         count(*) FILTER (WHERE NOT {_VALID_SQL} AND NOT {_BLANK_SQL}) AS invalid
  FROM radio_contacts
)
SELECT callsign, count(*) AS contacts FROM radio_contacts, audit
WHERE {_VALID_SQL} AND audit.invalid < 0.1 * audit.valid
GROUP BY callsign
"""

CALLSIGN_COUNTRIES_SQL = f"""
WITH signs AS (SELECT callsign FROM radio_contacts WHERE {_VALID_SQL}),
mapped AS (
  SELECT s.callsign, (SELECT trim(country, ' ') FROM callsign_ranges r WHERE r.upper_bound >= s.callsign
                      ORDER BY r.upper_bound LIMIT 1) AS country
  FROM signs s
)
SELECT country, count(*) AS contacts FROM mapped GROUP BY country
"""

CONTACT_COORDINATE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = 0) AS zeros,
       count(*) FILTER (WHERE {c} <> 0 AND abs({c}) > {lim}) AS out_of_range,
       count(*) FILTER (WHERE {c} <> 0 AND abs({c}) <= {lim}) AS valid
FROM radio_contacts""" for c, lim in COORDINATES.items())


def radio_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "radio_contacts",
                      ["contact_id", "callsign", "contactlat", "contactlong", "mylat", "mylong", "logged_at"])


def sign_validity(callsign: str = "callsign"):
    c = F.col(callsign)
    return (F.when(c.rlike(CALLSIGN_PATTERN), "valid")
             .when(c.isNull() | c.rlike(BLANK_PATTERN), "blank")
             .otherwise("invalid"))


def callsign_audit(contacts: DataFrame) -> dict:
    """Valid, invalid and blank sign counts in one pass."""
    flag = sign_validity()
    row = contacts.agg(*[F.count_if(flag == k).alias(k) for k in ("valid", "invalid", "blank")]).first()
    return row.asDict()


def callsign_contact_counts(spark: SparkSession, base_dir: str, ratio: float = 0.1) -> DataFrame:
    """Per valid sign its contact count, released only when invalid < ratio x valid.

    The audit counts are written next to the result whether or not the gate opens;
    if it stays shut, the result is written without rows.
    """
    contacts = radio_contacts(spark, base_dir).select("callsign")
    audit = callsign_audit(contacts)
    out = run_dir(spark, "callsign_audit")
    spark.createDataFrame([audit]).write.mode("overwrite").json(f"{out}/audit")
    counts = (contacts.filter(sign_validity() == "valid")
              .groupBy("callsign").agg(F.count(F.lit(1)).alias("contacts")))
    quality_gate(counts, audit["valid"], audit["invalid"], ratio).write.parquet(f"{out}/counts")
    return spark.read.schema("callsign string, contacts bigint").parquet(f"{out}/counts")


def country_ranges(ranges: DataFrame) -> DataFrame:
    """(lower, upper, country): each bound covers keys above the previous bound up to itself.

    The range table is small and fixed (its size is checked by the caller), so
    the ordering window over it is cheap.
    """
    w = Window.orderBy("upper_bound")
    return ranges.select(F.lag("upper_bound").over(w).alias("lower"), "upper_bound",
                         F.trim(F.col("country")).alias("country"))


def range_lookup(keys: DataFrame, key: str, ranges: DataFrame) -> DataFrame:
    """Forward as-of match of each key to the smallest upper bound >= key (keys above all bounds get null).

    A key in ``(lower, upper]`` starts with a character between the first
    characters of ``lower`` and ``upper``, so each range is listed under every
    first character it spans and the join is an equi-join on the key's first
    character plus the range test: a key meets only the few ranges of its
    bucket instead of all of them.  Spark broadcasts the ranges while they are
    small.  Keys must be non-empty.
    """
    r = country_ranges(ranges)
    first = F.when(F.col("lower").isNull(), F.lit(0)).otherwise(F.ascii("lower"))
    bucketed = r.withColumn("_b", F.explode(F.sequence(first, F.ascii("upper_bound"))))
    probe = keys.withColumn("_b", F.ascii(key))
    cond = ((probe["_b"] == bucketed["_b"]) & (probe[key] <= bucketed["upper_bound"])
            & (bucketed["lower"].isNull() | (probe[key] > bucketed["lower"])))
    joined = probe.join(bucketed, cond, "left")
    return joined.select(*[probe[c] for c in keys.columns], bucketed["country"])


def callsign_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts per country, valid signs mapped through sorted prefix upper bounds."""
    contacts = radio_contacts(spark, base_dir).select("callsign").filter(sign_validity() == "valid")
    per_sign = contacts.groupBy("callsign").agg(F.count(F.lit(1)).alias("n"))
    ranges = read_table(spark, base_dir, "callsign_ranges", ["upper_bound", "country"])
    mapped = range_lookup(per_sign, "callsign", ranges)
    return mapped.groupBy("country").agg(F.sum("n").cast("bigint").alias("contacts"))


def contact_coordinate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per coordinate column: nulls, exact zeros, out-of-range and valid values, from one pass."""
    contacts = radio_contacts(spark, base_dir)
    aggs = []
    for c, lim in COORDINATES.items():
        x = F.col(c)
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"), F.count_if(x == 0).alias(f"{c}__zeros"),
                 F.count_if((x != 0) & (F.abs(x) > lim)).alias(f"{c}__out_of_range"),
                 F.count_if((x != 0) & (F.abs(x) <= lim)).alias(f"{c}__valid")]
    wide = contacts.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in
                                                      ("nulls", "zeros", "out_of_range", "valid")])
            for c in COORDINATES]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def contact_distances(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Metres on the WGS-84 ellipsoid from each contact to its station, 3-sigma outliers removed."""
    contacts = radio_contacts(spark, base_dir).dropna(subset=list(COORDINATES))
    with_distance = contacts.select(
        "contact_id", "callsign",
        ellipsoid_distance(F.col("contactlat"), F.col("contactlong"), F.col("mylat"), F.col("mylong")).alias("distance_m"))
    out = run_dir(spark, "contact_distances")
    io.write_parquet(with_distance, out)
    return remove_outliers(spark.read.parquet(out), "distance_m", k)


def callsign_directory(ranges: list[tuple[str, str]]):
    """An in-process directory client: call sign to country by sorted upper bounds."""
    bounds = [u for u, _ in ranges]
    countries = [c.strip() for _, c in ranges]

    def client_factory():
        def lookup(sign):
            if sign is None:
                return None
            i = bisect.bisect_left(bounds, sign)
            return countries[i] if i < len(bounds) else None
        return lookup

    return client_factory


def contact_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct valid call sign looked up in a directory service, one client per partition.

    The directory here is built from the prefix-range table (small and fixed);
    a real service client plugs into the same per-partition factory.
    """
    contacts = radio_contacts(spark, base_dir).filter(sign_validity() == "valid")
    ranges = read_table(spark, base_dir, "callsign_ranges", ["upper_bound", "country"])
    table = sorted((r[0], r[1]) for r in ranges.collect())
    factory = callsign_directory(table)
    return enrich_partitions(contacts, "callsign", factory, "callsign string, country string", "country")


def external_program_rows(spark: SparkSession, base_dir: str, command: str = "tr a-z A-Z") -> DataFrame:
    """Each partition's contact rows streamed as CSV lines through an external program."""
    contacts = radio_contacts(spark, base_dir).select("contact_id", "callsign", "mylat", "mylong")
    return pipe_rows(contacts, command)

"""Batch jobs over web-server access logs: parsing and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.weblogs import LOG_COLUMNS, split_logs, with_log_fields
from quarry.operators.relational import top_k
from quarry.operators.udfs import heavy_items
from quarry.operators.windows import next_in_order, prefix_sum
from quarry.session import run_dir, use_utc
from quarry.sources import files as io
from quarry.tables import read_table

# Parsed log lines; shared by the reference SQL of every job below.
PARSED_LOGS_SQL = r"""
WITH m AS (
  SELECT file_name, line_no, line,
         regexp_extract(line, '^(\S+) (\S+) (\S+) \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+)',
                        ['ip', 'identd', 'user_id', 'ts', 'method', 'endpoint', 'protocol', 'status', 'bytes']) AS g
  FROM access_log
), parsed_logs AS (
  SELECT file_name, line_no, line, g.ip, g.identd, g.user_id,
         CAST(try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS time,
         g.method, g.endpoint, g.protocol, CAST(g.status AS INTEGER) AS status, TRY_CAST(g.bytes AS BIGINT) AS bytes
  FROM m
  WHERE g.ip <> '' AND try_strptime(g.ts, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AND TRY_CAST(g.bytes AS BIGINT) IS NOT NULL
)
"""

ACCESS_LOG_INGEST_SQL = PARSED_LOGS_SQL + """
SELECT file_name, line_no, ip, identd, user_id, time, method, endpoint, protocol, status, bytes FROM parsed_logs
"""

LOG_CONTENT_SIZE_STATS_SQL = PARSED_LOGS_SQL + """
SELECT count(*) AS request_count, CAST(sum(bytes) AS BIGINT) AS total_bytes, min(bytes) AS min_bytes,
       max(bytes) AS max_bytes, CAST(trunc(sum(bytes) / count(*)) AS BIGINT) AS mean_bytes
FROM parsed_logs
"""

LOG_RESPONSE_CODE_COUNTS_SQL = PARSED_LOGS_SQL + """
SELECT status, count(*) AS request_count FROM parsed_logs GROUP BY status
"""

LOG_FREQUENT_IPS_SQL = PARSED_LOGS_SQL + """
SELECT ip, count(*) AS request_count FROM parsed_logs GROUP BY ip HAVING count(*) > 10
"""

LOG_TOP_ENDPOINTS_SQL = PARSED_LOGS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, endpoint) AS INTEGER) AS rank, endpoint, count(*) AS request_count
FROM parsed_logs GROUP BY endpoint ORDER BY rank LIMIT 10
"""

LOG_ALERT_UNION_SQL = PARSED_LOGS_SQL + """
SELECT 'error' AS flag, file_name, line_no, status, bytes FROM parsed_logs WHERE status BETWEEN 500 AND 599
UNION ALL
SELECT 'large' AS flag, file_name, line_no, status, bytes FROM parsed_logs WHERE bytes > 100000
"""


def access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log", ["file_name", "line_no", "line"])


def parsed_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return split_logs(access_log(spark, base_dir))[0]


def access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every log line into nine typed columns; unparseable lines go to a reject table."""
    use_utc(spark)
    place = ["file_name", "line_no"]
    parsed, _ = io.write_checked(with_log_fields(access_log(spark, base_dir)), [*place, *LOG_COLUMNS], [*place, "line"],
                                 run_dir(spark, "access_log_ingest"))
    return parsed


def content_size_stats(logs: DataFrame) -> DataFrame:
    """Count, sum, min, max and integer mean (toward zero) of response sizes."""
    return logs.agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("bytes").alias("total_bytes"),
        F.min("bytes").alias("min_bytes"),
        F.max("bytes").alias("max_bytes"),
    ).withColumn("mean_bytes", F.expr("try_divide(total_bytes, request_count)").cast("bigint"))


def log_content_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_size_stats(parsed_logs(spark, base_dir))


def log_response_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_logs(spark, base_dir).groupBy("status").agg(F.count(F.lit(1)).alias("request_count"))


def log_frequent_ips(spark: SparkSession, base_dir: str, above: int = 10) -> DataFrame:
    counts = parsed_logs(spark, base_dir).groupBy("ip").agg(F.count(F.lit(1)).alias("request_count"))
    return counts.filter(F.col("request_count") > above)


def log_top_endpoints(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    counts = parsed_logs(spark, base_dir).groupBy("endpoint").agg(F.count(F.lit(1)).alias("request_count"))
    return top_k(counts, [F.desc("request_count"), F.asc("endpoint")], k).select("rank", "endpoint", "request_count")


def log_alert_union(spark: SparkSession, base_dir: str, large: int = 100000) -> DataFrame:
    """Bag union of server-error lines and large-response lines; a line in both appears twice."""
    logs = parsed_logs(spark, base_dir).select("file_name", "line_no", "status", "bytes")
    errors = logs.filter(F.col("status").between(500, 599)).withColumn("flag", F.lit("error"))
    big = logs.filter(F.col("bytes") > large).withColumn("flag", F.lit("large"))
    cols = ["flag", "file_name", "line_no", "status", "bytes"]
    return errors.select(*cols).unionByName(big.select(*cols))


LOG_HOURLY_STATUS_MIX_SQL = PARSED_LOGS_SQL + """
SELECT date_trunc('hour', time) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok_2xx,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirect_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_5xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS error_share
FROM parsed_logs GROUP BY 1
"""


def log_hourly_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC hour split by status class, with the share of server errors."""
    logs = parsed_logs(spark, base_dir)
    s = F.col("status")
    return logs.groupBy(F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s.between(200, 299)).alias("ok_2xx"), F.count_if(s.between(300, 399)).alias("redirect_3xx"),
        F.count_if(s.between(400, 499)).alias("client_4xx"), F.count_if(s.between(500, 599)).alias("server_5xx"),
        (F.count_if(s.between(500, 599)) / F.count(F.lit(1))).alias("error_share"))


LOG_VISITOR_SESSIONS_SQL = PARSED_LOGS_SQL + """
, flagged AS (
  SELECT *, CASE WHEN time - lag(time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM parsed_logs WINDOW w AS (PARTITION BY ip ORDER BY time)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY time RANGE UNBOUNDED PRECEDING) AS visit FROM flagged
)
SELECT ip, min(time) AS visit_start, max(time) AS visit_end, count(*) AS requests,
       count(DISTINCT endpoint) AS endpoints, CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY ip, visit
"""


def log_visitor_sessions(spark: SparkSession, base_dir: str, silence_s: int = 1800) -> DataFrame:
    """Visits of each IP: its requests with no more than ``silence_s`` seconds between one and the next.

    Log times are whole seconds. The seconds in which an IP was active are
    numbered by visit first, block by block, so a very busy IP isn't tied to one task.
    """
    logs = parsed_logs(spark, base_dir).withColumn("second", F.unix_seconds("time"))
    active = next_in_order(logs.select("ip", "second").distinct(), ["ip"], "second", "next")
    ends = F.coalesce(F.col("next") - F.col("second") > silence_s, F.lit(False)).cast("int")
    visits = prefix_sum(active.select("ip", "second", ends.alias("ends")), ["ip"], "second", "ends", "visit")
    return logs.join(visits.select("ip", "second", "visit"), ["ip", "second"]).groupBy("ip", "visit").agg(
        F.min("time").alias("visit_start"), F.max("time").alias("visit_end"), F.count(F.lit(1)).alias("requests"),
        F.count_distinct("endpoint").alias("endpoints"), F.sum("bytes").alias("bytes")).drop("visit")


LOG_BANDWIDTH_CLIENTS_SQL = PARSED_LOGS_SQL + """
SELECT ip, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, sum(bytes) / (SELECT sum(bytes) FROM parsed_logs) AS share
FROM parsed_logs GROUP BY ip HAVING 100 * sum(bytes) > (SELECT sum(bytes) FROM parsed_logs)
"""


def log_bandwidth_clients(spark: SparkSession, base_dir: str, per_cent: int = 1) -> DataFrame:
    """Clients that take more than ``per_cent`` of all bytes served.

    A first pass finds the few that may do so; only those are then counted
    exactly, together with the sum of all others.
    """
    logs = parsed_logs(spark, base_dir).select("ip", "bytes")
    candidates = heavy_items(logs, "ip", "bytes", per_cent / 100).withColumnRenamed("ip", "client")
    sums = logs.join(F.broadcast(candidates), F.col("ip") == F.col("client"), "left").groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    total = F.sum("bytes").over(Window.partitionBy())
    return (sums.withColumn("total", total).filter(F.col("client").isNotNull() & (100 * F.col("bytes") > per_cent * F.col("total")))
            .select(F.col("client").alias("ip"), "requests", "bytes", (F.col("bytes") / F.col("total")).alias("share")))

"""Statistics jobs over hourly bike rentals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats as S
from quarry.tables import read_table

WEATHER = ["temp", "atemp", "hum", "windspeed"]
DESCRIBED = ["temp", "atemp", "hum", "windspeed", "cnt"]
CATEGORIES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
BIKE_COLUMNS = ["station_id", "dteday", *CATEGORIES, *WEATHER, "cnt"]

BIKE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, count(*) - count({c}) AS nulls
FROM bike_hours""" for c in DESCRIBED)

BIKE_FIVE_NUMBERS_SQL = """
SELECT season, CAST(min(cnt) AS DOUBLE) AS min, quantile_cont(cnt, 0.25) AS q1, quantile_cont(cnt, 0.5) AS median,
       quantile_cont(cnt, 0.75) AS q3, CAST(max(cnt) AS DOUBLE) AS max
FROM bike_hours GROUP BY season
"""

BIKE_MEAN_STANDARD_ERROR_SQL = """
WITH g AS (
  SELECT weathersit, count(cnt) AS n, CAST(min(cnt) AS DOUBLE) AS min, avg(cnt) AS mean,
         CASE WHEN count(cnt) >= 2 THEN stddev_samp(cnt) / sqrt(count(cnt)) END AS se, CAST(max(cnt) AS DOUBLE) AS max
  FROM bike_hours GROUP BY weathersit
)
SELECT weathersit, n, min, mean - se AS lower, mean, mean + se AS upper, max, se FROM g
"""

BIKE_RENTAL_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(cnt AS DOUBLE) AS x FROM bike_hours WHERE cnt >= 0 AND cnt < 1000),
s AS (SELECT count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM v),
b AS (SELECT CAST(floor(x / 50) AS INTEGER) AS bin, count(*) AS c FROM v GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT bins.bin, bins.bin * 50.0 AS lo, bins.bin * 50.0 + 50 AS hi, coalesce(b.c, 0) AS count,
       coalesce(b.c, 0) / (s.n * 50.0) AS density,
       exp(-0.5 * power((bins.bin * 50.0 + 25 - s.m) / s.sd, 2)) / (s.sd * sqrt(2 * pi())) AS normal
FROM bins LEFT JOIN b ON bins.bin = b.bin, s
"""

BIKE_COVARIANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS x, '{b}' AS y, covar_samp({a}, {b}) AS covariance,
       CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN corr({a}, {b}) END AS correlation
FROM (SELECT {a}, {b} FROM bike_hours WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""
    if a != b else
    f"""SELECT '{a}' AS x, '{b}' AS y, var_samp({a}) AS covariance,
       CASE WHEN var_samp({a}) > 0 THEN 1.0 END AS correlation FROM bike_hours"""
    for a in DESCRIBED for b in DESCRIBED)

BIKE_ZSCORES_SQL = """
WITH s AS (SELECT avg(temp) AS mt, stddev_samp(temp) AS st, avg(cnt) AS mc, stddev_samp(cnt) AS sc FROM bike_hours)
SELECT station_id, dteday, hr, (temp - mt) / st AS z_temp, (cnt - mc) / sc AS z_cnt FROM bike_hours, s
"""

BIKE_SIMPLE_OLS_SQL = """
WITH f AS (
  SELECT regr_count(cnt, temp) AS n, regr_slope(cnt, temp) AS slope, regr_intercept(cnt, temp) AS intercept,
         regr_r2(cnt, temp) AS r2, regr_sxx(cnt, temp) AS sxx, regr_syy(cnt, temp) AS syy, regr_avgx(cnt, temp) AS mx
  FROM bike_hours
)
SELECT CAST(n AS BIGINT) AS n, slope, intercept, r2, sqrt((syy - slope * slope * sxx) / (n - 2) / sxx) AS se_slope,
       sqrt((syy - slope * slope * sxx) / (n - 2) * (1.0 / n + mx * mx / sxx)) AS se_intercept
FROM f
"""

BIKE_LONG_FORMAT_SQL = """
SELECT station_id, dteday, hr, variable, value FROM (
  SELECT station_id, dteday, hr, 'temp' AS variable, temp AS value FROM bike_hours UNION ALL
  SELECT station_id, dteday, hr, 'atemp', atemp FROM bike_hours UNION ALL
  SELECT station_id, dteday, hr, 'hum', hum FROM bike_hours UNION ALL
  SELECT station_id, dteday, hr, 'windspeed', windspeed FROM bike_hours)
"""

BIKE_BASELINE_METRICS_SQL = """
WITH m AS (SELECT hr, avg(cnt) AS p FROM bike_hours GROUP BY hr),
j AS (SELECT b.cnt AS y, m.p AS p FROM bike_hours b JOIN m USING (hr))
SELECT count(*) AS n, avg((p - y) * (p - y)) AS mse, avg(abs(p - y)) AS mae,
       CASE WHEN bool_and(p > -1 AND y > -1) THEN sqrt(avg(power(ln(1 + p) - ln(1 + y), 2))) END AS rmsle,
       avg(CASE WHEN round(p) <> y THEN 1.0 ELSE 0.0 END) AS mismatch_rate
FROM j
"""


def bike_hours(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base_dir, "bike_hours", columns or BIKE_COLUMNS)


def bike_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.describe_columns(bike_hours(spark, base_dir, DESCRIBED), DESCRIBED)


def bike_five_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.five_number_summary(bike_hours(spark, base_dir, ["season", "cnt"]), "cnt", "season")


def bike_mean_standard_error(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.mean_standard_error(bike_hours(spark, base_dir, ["weathersit", "cnt"]), "cnt", "weathersit")


def bike_rental_histogram(spark: SparkSession, base_dir: str, lo: float = 0.0, width: float = 50.0,
                          bins: int = 20) -> DataFrame:
    """Left-closed bins with empty ones, density and the fitted normal curve at each midpoint."""
    x = F.col("cnt").cast("double")
    values = bike_hours(spark, base_dir, ["cnt"]).select(x.alias("x")).filter(
        (F.col("x") >= lo) & (F.col("x") < lo + width * bins))
    fit = values.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"), F.stddev_samp("x").alias("sd")).first()
    counts = values.groupBy(F.floor((F.col("x") - lo) / width).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    n, m, sd = fit["n"], fit["m"], fit["sd"]
    mid = F.lit(lo) + F.col("bin") * width + width / 2
    normal = (F.exp(F.lit(-0.5) * F.pow((mid - F.lit(m)) / F.lit(sd), 2)) / F.lit(sd * math.sqrt(2 * math.pi))
              if sd else F.lit(None).cast("double"))
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("lo"), (F.lit(lo + width) + F.col("bin") * width).alias("hi"),
                    F.coalesce("count", F.lit(0)).alias("count"))
            .withColumn("density", F.col("count") / F.lit(float(n * width)) if n else F.lit(None).cast("double"))
            .withColumn("normal", normal))


def bike_covariance(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.covariance_matrix(bike_hours(spark, base_dir, DESCRIBED), DESCRIBED)


def bike_zscores(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = bike_hours(spark, base_dir, ["station_id", "dteday", "hr", "temp", "cnt"])
    return S.zscores(rows, ["temp", "cnt"], ["station_id", "dteday", "hr"])


def bike_simple_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.simple_ols(bike_hours(spark, base_dir, ["temp", "cnt"]), "cnt", "temp")


def bike_principal_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eigenvalues and unit eigenvectors of the sample covariance matrix of temperature and humidity."""
    rows = bike_hours(spark, base_dir, ["temp", "hum"]).dropna()
    c = rows.agg(F.var_samp("temp").alias("a"), F.covar_samp("temp", "hum").alias("b"), F.var_samp("hum").alias("d")).first()
    axes = S.symmetric_2x2_eigen(c["a"], c["b"], c["d"])
    return spark.createDataFrame([(i + 1, *axis) for i, axis in enumerate(axes)],
                                 "component int, eigenvalue double, v_temp double, v_hum double")


def bike_long_format(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = bike_hours(spark, base_dir, ["station_id", "dteday", "hr", *WEATHER])
    return rows.unpivot(["station_id", "dteday", "hr"], WEATHER, "variable", "value")


def bike_gradient_descent_trace(spark: SparkSession, base_dir: str, rate: float = 0.5, steps: int = 100) -> DataFrame:
    """Full-batch gradient descent on the mean squared error of cnt against temp.

    Every step's gradient and loss are functions of six moments (n, sums of
    x, y, x^2, xy and y^2), so one distributed aggregate gives the exact trace.
    """
    rows = bike_hours(spark, base_dir, ["temp", "cnt"]).select(F.col("temp").alias("x"), F.col("cnt").cast("double").alias("y"))
    m = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                 F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
                 F.sum(F.col("y") * F.col("y")).alias("syy")).first()
    n, sx, sy, sxx, sxy, syy = (float(m[k] or 0) for k in ("n", "sx", "sy", "sxx", "sxy", "syy"))

    def loss(w: float, b: float) -> float:
        return (w * w * sxx + 2 * w * b * sx + n * b * b - 2 * w * sxy - 2 * b * sy + syy) / n

    w = b = 0.0
    trace = []
    for step in range(steps + 1):
        trace.append((step, w, b, loss(w, b)))
        gw = 2.0 / n * (w * sxx + b * sx - sxy)
        gb = 2.0 / n * (w * sx + n * b - sy)
        w, b = w - rate * gw, b - rate * gb
    return spark.createDataFrame(trace, "step int, w double, b double, loss double")


def bike_baseline_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors of predicting each hour's mean rentals: MSE, MAE, RMSLE and mismatch rate.

    Hour means are one row per hour of the day (at most 24), broadcast back
    onto the rows instead of a window that would gather each hour in one task.
    """
    rows = bike_hours(spark, base_dir, ["hr", "cnt"])
    means = rows.groupBy("hr").agg(F.avg("cnt").alias("prediction"))
    scored = rows.join(F.broadcast(means), "hr").select(F.col("cnt").cast("double").alias("label"), "prediction")
    return regression_metrics(scored, "label", "prediction")


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, MSE, MAE, RMSLE (null if any value is at most -1) and rounded mismatch rate, in one aggregate."""
    y, p = F.col(label), F.col(prediction)
    sq_log = F.pow(F.log1p(p) - F.log1p(y), 2)
    return df.agg(
        F.count(F.lit(1)).alias("n"), F.avg((p - y) * (p - y)).alias("mse"), F.avg(F.abs(p - y)).alias("mae"),
        F.when(F.bool_and((p > -1) & (y > -1)), F.sqrt(F.avg(F.when((p > -1) & (y > -1), sq_log)))).alias("rmsle"),
        F.avg(F.when(F.round(p) != y, 1.0).otherwise(0.0)).alias("mismatch_rate"))

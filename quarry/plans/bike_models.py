"""Regression models of hourly bike rentals: features, split, linear model, tree, save and reload."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml as M
from quarry.operators.relational import split_by_key
from quarry.plans.bikes import CATEGORIES, WEATHER, bike_hours
from quarry.session import run_dir

KEY = ["station_id", "dteday", "hr"]


def bike_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled dense feature lists: full one-hot category blocks, then mean-imputed weather."""
    rows = bike_hours(spark, base_dir)
    model = M.fit(M.one_hot_stages(CATEGORIES, WEATHER), rows)
    return model.transform(rows).select(
        *KEY, F.col("cnt").cast("double").alias("label"), vector_to_array("features").alias("features"))


def split_rows(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every bike row labelled ``train`` or ``test`` (80/20), from a hash of the seed and the row key."""
    return split_by_key(bike_hours(spark, base_dir), [0.8, 0.2], seed, ["train", "test"], KEY)


def bike_train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return split_rows(spark, base_dir, seed).select(*KEY, "cnt", "split")


def _train_test(spark: SparkSession, base_dir: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    labelled = split_rows(spark, base_dir, seed).withColumn("label", F.col("cnt").cast("double"))
    out = run_dir(spark, "bike_split")
    labelled.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    return stored.filter(F.col("split") == "train").drop("split"), stored.filter(F.col("split") == "test").drop("split")


def fit_linear(train: DataFrame) -> PipelineModel:
    stages = M.one_hot_stages(CATEGORIES, WEATHER, handle_invalid="keep")
    stages.append(LinearRegression(featuresCol="features", labelCol="label", fitIntercept=True, solver="normal"))
    return M.fit(stages, train)


def bike_linear_regression(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Least-squares model on one-hot categories and imputed weather, fitted on training rows only.

    Test MSE, MAE and RMSLE are written as a report beside the predictions.
    """
    train, test = _train_test(spark, base_dir, seed)
    model = fit_linear(train.cache())
    scored = model.transform(test).select(*KEY, "label", "prediction")
    M.write_report(spark, M.regression_report(scored), f"{run_dir(spark, 'bike_linear_regression')}/test_metrics")
    train.unpersist()
    return scored


def bike_tree_regression(spark: SparkSession, base_dir: str, seed: int = 42, depth: int = 5) -> DataFrame:
    """Depth-limited regression tree on raw category codes and imputed weather; reports depth, nodes and rules."""
    train, test = _train_test(spark, base_dir, seed)
    stages = M.raw_code_stages(CATEGORIES, WEATHER)
    stages.append(DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=depth, seed=seed))
    model = M.fit(stages, train.cache())
    tree = model.stages[-1]
    scored = model.transform(test).select(*KEY, "label", "prediction")
    report = {"depth": tree.depth, "nodes": tree.numNodes, "rules": tree.toDebugString, **M.regression_report(scored)}
    M.write_report(spark, report, f"{run_dir(spark, 'bike_tree_regression')}/report")
    train.unpersist()
    return scored


def bike_model_save_reload(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Save the fitted linear pipeline with its preprocessing, reload it, and score test rows with both."""
    train, test = _train_test(spark, base_dir, seed)
    model = fit_linear(train)
    folder = f"{run_dir(spark, 'bike_model')}/model"
    model.write().overwrite().save(folder)
    reloaded = PipelineModel.load(folder)
    keyed = test.withColumn("_row", F.monotonically_increasing_id())
    stored = f"{folder}_rows"
    keyed.write.mode("overwrite").parquet(stored)
    keyed = spark.read.parquet(stored)
    a = model.transform(keyed).select("_row", *KEY, F.col("prediction").alias("prediction_before"))
    b = reloaded.transform(keyed).select("_row", F.col("prediction").alias("prediction_after"))
    return a.join(b, "_row").select(*KEY, "prediction_before", "prediction_after")


def _one_hot_sql(c: str) -> str:
    return (f"list_transform((SELECT list(DISTINCT {c} ORDER BY {c}) FROM bike_hours), "
            f"lambda v: CAST({c} = v AS DOUBLE))")


BIKE_FEATURES_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"avg({w}) AS m_{w}" for w in WEATHER) + " FROM bike_hours)\n"
    "SELECT station_id, dteday, hr, CAST(cnt AS DOUBLE) AS label, list_concat("
    + ", ".join(_one_hot_sql(c) for c in CATEGORIES) + ", ["
    + ", ".join(f"coalesce({w}, m_{w})" for w in WEATHER) + "]) AS features\nFROM bike_hours, m"
)

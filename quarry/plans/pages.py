"""Finding web pages of lasting interest from their measured features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml as M
from quarry.session import run_dir, shared_dir
from quarry.sources import files as io
from quarry.tables import read_table

NUMBERS = [f"n{i}" for i in range(10)]
NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def page_rows(lines: DataFrame) -> DataFrame:
    """Category, ten numbers and label of each line, and whether it is ``usable``.

    Quotes are dropped; a missing number (``?``) and negative ones become 0, a missing label null.
    """
    fields = F.split(F.regexp_replace("line", '"', ""), "\t", -1)
    parts = lines.withColumn("fields", fields)
    raw = {name: F.get("fields", F.lit(i + 2)) for i, name in enumerate(NUMBERS)}
    numbers = {name: F.when(value == "?", 0.0).when(value.rlike(NUMBER_SHAPE), F.greatest(value.try_cast("double"), F.lit(0.0)))
               for name, value in raw.items()}
    label = F.get("fields", F.lit(12))
    rows = parts.select("url_id", "line", F.get("fields", F.lit(1)).alias("category"), label.try_cast("int").alias("label"),
                        (F.size("fields") == 13).alias("whole"), label.isin("0", "1", "?").alias("labelled"),
                        *[value.alias(name) for name, value in numbers.items()])
    usable = F.col("whole") & F.col("labelled")
    for name in NUMBERS:
        usable &= F.col(name).isNotNull()
    return rows.withColumn("usable", F.coalesce(usable, F.lit(False))).drop("whole", "labelled")


def page_evergreen_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a page keeps its readers' interest, for every usable line.

    Boosted trees learn from the labelled pages whose id isn't divisible by
    five; the others measure accuracy and ROC area. Unusable lines, the model
    with its preprocessing and the report are written.
    """
    shared_dir(spark)
    out = run_dir(spark, "evergreen_pages")
    page_rows(read_table(spark, base_dir, "page_features", ["url_id", "line"])).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    io.write_parquet(lines.filter(~F.col("usable")).select("url_id", "line"), f"{out}/rejects")
    pages = lines.filter("usable").drop("line", "usable")

    shaping = Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_index", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="category_index", outputCol="category_block", dropLast=False),
        VectorAssembler(inputCols=["category_block", *NUMBERS], outputCol="features"),
    ]).fit(pages)
    labelled = shaping.transform(pages.filter("label is not null"))
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, seed=7).fit(labelled.filter("url_id % 5 <> 0"))
    model = PipelineModel(stages=[*shaping.stages, trees])
    model.write().save(f"{out}/model")

    tested = trees.transform(labelled.filter("url_id % 5 = 0"))
    accuracy = tested.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    M.write_report(spark, {"accuracy": accuracy, **M.binary_areas(tested, "label", "rawPrediction")}, f"{out}/report")
    probability = F.element_at(vector_to_array("probability"), 2)
    return model.transform(pages).select("url_id", "label", vector_to_array("features").alias("features"), probability.alias("probability"),
                                         (probability >= 0.5).cast("int").alias("prediction"))

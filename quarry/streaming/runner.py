"""Running streaming queries to completion with checkpoints, and idempotent batch sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.fs import exists


def run_available(spark: SparkSession, writer, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now (in bounded batches), then stop; state is checkpointed."""
    with one_state_store_per_core(spark):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


@contextmanager
def one_state_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Queries first started within keep their state in no more parts than the cluster has cores.

    A micro-batch is bounded, so it needs no more parts as the input grows. Every
    part commits with every micro-batch, whatever it holds, and its task reports
    figures for each of the parts to the driver: their size grows with the square
    of the number of parts. A query keeps the setting that it was started with.
    """
    setting = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def run_folders(stream: Callable[[str], DataFrame], landing: str | Sequence[str], out: str,
                build: Callable[[DataFrame, int], DataFrame | None]) -> None:
    """Write ``build`` of every micro-batch available in ``landing`` below ``out/batches``.

    Several landing folders have a stream and a checkpoint each, and all run at
    once: a micro-batch of one small file keeps a single core busy. Use it for
    reports in which nothing crosses from one micro-batch to another, and give
    the folders in the same order when resuming.
    """
    folders = {"": landing} if isinstance(landing, str) else {f"/folder={i}": folder for i, folder in enumerate(landing)}
    queries = []
    try:
        for name, folder in folders.items():
            writer = stream(folder).writeStream.foreachBatch(per_batch(f"{out}/batches{name}", build))
            queries.append(writer.option("checkpointLocation", f"{out}/checkpoint{name}").trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def without_shuffle(batch: DataFrame) -> DataFrame:
    """The same rows; those of a single partition, like a small file, are then grouped without a shuffle."""
    return batch.coalesce(1) if batch.rdd.getNumPartitions() == 1 else batch


def per_batch(folder: str, build: Callable[[DataFrame, int], DataFrame | None], skip_empty: bool = True,
              fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``build(batch)`` to ``folder/batch=<id>``.

    The folder of a batch is overwritten on retry, so a replayed batch leaves
    the same output (idempotent).  Empty batches write nothing.  A batch of a
    single partition, like a small file, is grouped without a shuffle.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = without_shuffle(batch)
        if skip_empty and batch.isEmpty():
            return
        result = build(batch, batch_id)
        if result is not None:
            result.write.mode("overwrite").format(fmt).save(f"{folder}/batch={batch_id}")

    return write


def overwrite_result(folder: str, build: Callable[[DataFrame, int], DataFrame] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function replacing ``folder`` with the latest complete result."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = batch if build is None else build(batch, batch_id)
        result.write.mode("overwrite").parquet(folder)

    return write


def read_batches(spark, folder: str, schema: str) -> DataFrame:
    """All per-batch output folders read back with the declared schema (the batch id left out).

    A stream whose batches wrote nothing leaves no folder, and gives no rows.
    """
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    names = [part.strip().split()[0] for part in schema.split(",")]
    return spark.read.schema(schema).parquet(folder).select(*names)


def latest_rows(spark, folder: str, schema: str, keys: list[str]) -> DataFrame:
    """The last row written for each of ``keys`` by the batches of an update-mode stream."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(folder)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*").select(*[c for c in rows.columns if c != "batch"])


def run_updates(aggregate: DataFrame, out: str, keys: list[str]) -> DataFrame:
    """Run a streaming aggregate over all that is available; returns its last row for each of ``keys``.

    A batch stores only the rows that it changed, so its output follows the batch and not the state.
    """
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in aggregate.schema)
    store = per_batch(f"{out}/batches", lambda batch, _: batch, skip_empty=False)
    run_available(aggregate.sparkSession, aggregate.writeStream.outputMode("update").foreachBatch(store), f"{out}/checkpoint")
    return latest_rows(aggregate.sparkSession, f"{out}/batches", schema, keys)

"""Word vectors from a factorised table of word associations, with no vocabulary on Spark's driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import saved


def association_weights(lines: DataFrame, tokens: str, window: int = 5, min_count: int = 5) -> DataFrame:
    """``word, other, weight``: how much more often two words stand within ``window`` words than by chance.

    The weight is the logarithm of that ratio, and pairs that meet no more often
    than by chance are left out. Each word seen ``min_count`` times or more also has
    a pair with itself, of weight 1 or more, so that words without neighbours keep a vector.
    Rarer words take part in no pair, but keep their places between others.
    Pairs are counted before they are shuffled, so a frequent word adds one row per
    task and neighbour.
    """
    words = lines.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = saved(words.filter(F.col("n") >= min_count), "vocabulary")
    after = lambda token, at: F.transform(F.slice(tokens, at + 2, window), lambda other: F.struct(token.alias("word"), other.alias("other")))
    pairs = lines.select(F.explode(F.flatten(F.transform(tokens, after))).alias("pair")).select("pair.*")
    counts = pairs.groupBy("word", "other").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(words.select("word"), "word", "left_semi").join(words.select(F.col("word").alias("other")), "other", "left_semi")
    both = counts.unionByName(counts.select(F.col("other").alias("word"), F.col("word").alias("other"), "n"))
    met = saved(both.groupBy("word", "other").agg(F.sum("n").alias("n")), "word-pairs")
    sums = met.groupBy("word").agg(F.sum("n").alias("word_n"))
    total = F.lit(float(sums.agg(F.sum("word_n")).first()[0] or 0))
    weights = (met.join(sums, "word").join(sums.select(F.col("word").alias("other"), F.col("word_n").alias("other_n")), "other")
               .select("word", "other", F.log(F.col("n") * total / F.col("word_n") / F.col("other_n")).alias("weight")).filter("weight > 0"))
    itself = words.select("word", F.col("word").alias("other"), F.lit(1.0).alias("weight"))
    return weights.unionByName(itself).groupBy("word", "other").agg(F.sum("weight").alias("weight"))


def add_vectors(rows: DataFrame, key: str, vector: Column, size: int) -> DataFrame:
    """``key`` and the sum of its vectors. Tasks add up their own rows before the shuffle."""
    sums = rows.select(key, vector.alias("v")).groupBy(key).agg(*[F.sum(F.get("v", F.lit(i))).alias(f"_{i}") for i in range(size)])
    return sums.select(key, F.array(*[f"_{i}" for i in range(size)]).alias("vector"))


def as_rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def as_batch(keys: pa.Array, name: str, rows: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))], names=[name, "vector"])


def inner_products(vectors: DataFrame, size: int) -> np.ndarray:
    """The ``size`` x ``size`` products of the columns of all vectors."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = as_rows(batch, size)
            total += rows.T @ rows
        yield as_batch(pa.array(np.arange(size, dtype=np.int32)), "line", total)

    parts = vectors.select("vector").mapInArrow(partial, "line int, vector array<double>")
    products = np.zeros((size, size))
    for line, vector in add_vectors(parts, "line", F.col("vector"), size).collect():
        products[line] = vector
    return products


def transformed(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Each vector times a small square matrix."""
    def times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch(batch["word"], "word", as_rows(batch, len(matrix)) @ matrix)

    return vectors.mapInArrow(times, "word string, vector array<double>")


def word_vectors(weights: DataFrame, size: int = 100, rounds: int = 4) -> DataFrame:
    """``word, vector``: the ``size`` strongest directions of a symmetric table of ``word, other, weight``.

    Start from vectors made by hashing the words. Each round multiplies them by the
    table, a join and a sum, and makes their columns orthogonal again, for which
    only ``size`` x ``size`` numbers reach the driver. The last round scales each direction
    by the root of its strength. Equal tables give equal vectors up to rounding.
    With fewer words than ``size``, the spare elements are 0.
    """
    start = F.array(*[F.xxhash64("word", F.lit(i)) / F.lit(2.0 ** 63) for i in range(size)])
    vectors = weights.select("word").distinct().select("word", start.alias("vector"))
    for left in reversed(range(rounds)):
        terms = weights.join(vectors.select(F.col("word").alias("other"), "vector"), "other")
        product = saved(add_vectors(terms, "word", F.transform("vector", lambda x: x * F.col("weight")), size), "word-vectors")
        squares, turn = np.linalg.eigh(inner_products(product, size))
        real = squares > squares.max() * 1e-12
        scale = np.where(real, np.where(real, squares, 1.0) ** (-0.5 if left else -0.25), 0.0)
        vectors = transformed(product, turn * scale)
    return vectors.select("word", F.col("vector").cast("array<float>").alias("vector"))

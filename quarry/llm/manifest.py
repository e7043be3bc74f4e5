"""Fingerprint a dataset as a Merkle tree, and check delivered rows against it by their proofs."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import number_rows, saved

FAN = 8
# A superblock is the part of a tree that one group reduces: four levels, 4,096 nodes at most.
LEVELS = 4
BLOCK = FAN ** LEVELS
NODE = "tree long, place long, size long, digest string"
PATH = "lefts array<string>, rights array<string>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a null as ``-``."""
    told = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[told(value.cast("string")) for value in values]), 256)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reduce_block(nodes: list[str], size: int) -> list[list[str]]:
    """Levels of a superblock from its nodes up, for a tree of ``size`` nodes on the lowest of them."""
    levels = [nodes]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest(*below[at:at + FAN]) for at in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """Joined digests before and after the node at ``place`` in its run, and after that of each node above it."""
    lefts, rights = [], []
    for nodes in levels[:-1]:
        first = place - place % FAN
        lefts.append("".join(nodes[first:place]))
        rights.append("".join(nodes[place + 1:first + FAN]))
        place //= FAN
    return lefts, rights


def fold(leaf: str, lefts: Sequence[str], rights: Sequence[str]) -> str:
    for left, right in zip(lefts, rights):
        leaf = digest(left, leaf, right)
    return leaf


def in_superblocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def superblock_roots(nodes: DataFrame) -> DataFrame:
    """The nodes one superblock higher. A tree that is down to one node keeps it."""
    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        levels = reduce_block(block.sort_values("place")["digest"].tolist(), int(block["size"].iloc[0]))
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[:1],
                             "size": -(-block["size"].iloc[:1] // BLOCK), "digest": levels[-1]})

    return in_superblocks(nodes.select("tree", "place", "size", "digest")).groupBy("tree", "block").applyInPandas(reduce, NODE)


def outer_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The path of siblings from each node to the root of all, given those of the superblocks' own roots."""
    def extend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = reduce_block(block["digest"].tolist(), int(block["size"].iloc[0]))
        paths = [siblings(levels, place) for place in range(len(block))]
        return pd.DataFrame({"tree": block["tree"], "place": block["place"],
                             "lefts": [lefts + list(outer["lefts"].iloc[0]) for lefts, _ in paths],
                             "rights": [rights + list(outer["rights"].iloc[0]) for _, rights in paths]})

    return in_superblocks(nodes).groupBy("tree", "block").cogroup(by_superblock(above)).applyInPandas(extend, f"tree long, place long, {PATH}")


def by_superblock(above: DataFrame):
    return above.withColumnRenamed("place", "block").groupBy("tree", "block")


def climb(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """``nodes`` and the roots of their superblocks, step by step until every tree is down to one node."""
    steps = [nodes]
    while largest > 1:
        steps.append(saved(superblock_roots(steps[-1]), "manifest"))
        largest = -(-largest // BLOCK)
    return steps


def merkle_manifest(docs: DataFrame, fields: Sequence[str], received: Sequence[str], id_col: str = "doc_id",
                    tree_col: str = "lang") -> DataFrame:
    """Fingerprint ``docs``, and check each row as received against the fingerprint.

    Every row is a leaf, the digest of its ``fields``. The leaves of each value of
    ``tree_col``, in order of ``id_col``, form a tree in which eight neighbours
    have one parent; the roots of these trees, in order of their value with null
    first, form the last tree. ``received`` names the columns that hold the same
    fields as they arrived. A row is verified if folding its received leaf with the
    siblings on its way up gives the root of all.

    Leaves are numbered in sorted ranges and reduced in superblocks of 4,096. The
    roots of these are a small table, which is reduced in the same way until one
    is left. On the way down, leaves and the outer nodes that they need meet by
    superblock. So no group grows with the data, however large a tree is.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    Nulls in any field have a digest of their own. Rows that repeat an id are
    leaves of their own, in order of their digests. An empty table has no rows.
    """
    rows = docs.select(docs[tree_col].alias("_value"), docs[id_col].alias("doc_id"), leaf_digest([docs[c] for c in fields]).alias("digest"),
                       leaf_digest([docs[c] for c in received]).alias("received"))
    placed = number_rows(saved(rows, "leaves"), ["_value"], ["doc_id", "digest", "received"], "place")
    trees = number_rows(placed.groupBy("_value").agg(F.count(F.lit(1)).alias("size")), [], ["_value"], "tree")
    n_trees, largest = trees.agg(F.count(F.lit(1)), F.max("size")).first()
    sizes = trees.withColumnRenamed("_value", "_tree_value")
    leaves = placed.join(sizes, F.col("_value").eqNullSafe(F.col("_tree_value"))).select(
        "tree", "place", "size", "digest", "doc_id", "received")

    steps = climb(leaves, largest or 0)
    subroots = steps[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                F.lit(n_trees).cast("long").alias("size"), "digest")
    tops = climb(subroots, n_trees)
    root = tops[-1].select("digest").first()
    none = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"))
    for nodes in reversed(tops[:-1]):
        paths = outer_paths(nodes, paths)
    above = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights")
    above = above.join(subroots.select(F.col("place").alias("tree"), F.col("digest").alias("subroot")), "tree")
    known = above.select("tree", "subroot")
    for nodes in reversed(steps[1:-1]):
        above = outer_paths(nodes, above).join(known, "tree")
    root = root[0] if root else None

    def prove(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        levels = reduce_block(block["digest"].tolist(), int(block["size"].iloc[0]))
        high = list(outer["lefts"].iloc[0]), list(outer["rights"].iloc[0])
        proofs, folded = [], []
        for place, leaf in enumerate(block["received"]):
            lefts, rights = (own + over for own, over in zip(siblings(levels, place), high))
            proofs.append(digest(*[part for pair in zip(lefts, rights) for part in pair]))
            folded.append(fold(leaf, lefts, rights))
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": outer["subroot"].iloc[0], "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [found == root for found in folded]})

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return in_superblocks(leaves).groupBy("tree", "block").cogroup(by_superblock(above)).applyInPandas(
        prove, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")

"""Property graphs as a vertex table and an edge table.

Vertices: ``node_id, label, name, released``.  Edges: ``edge_id, src_id,
dst_id, rel_type, role``.  Pattern matches are joins; deletions are
anti-joins; every change returns new tables.  Joins against the vertex ids go
through ``lookup_join``, which leaves broadcasts to Spark.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import lookup_join


def split_dangling(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, dangling)``: edges whose both endpoints exist, and the others."""
    ids = vertices.select(F.col("node_id")).distinct()
    src_ok = lookup_join(edges, ids.withColumnRenamed("node_id", "src_id"), "src_id", "left_semi")
    kept = lookup_join(src_ok, ids.withColumnRenamed("node_id", "dst_id"), "dst_id", "left_semi")
    dangling = edges.join(kept.select("edge_id"), "edge_id", "left_anti")
    return kept, dangling


def match_vertices(vertices: DataFrame, label: str, where=None) -> DataFrame:
    """Vertices with ``label`` and an optional extra predicate."""
    out = vertices.filter(F.col("label") == label)
    return out.filter(where) if where is not None else out


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One (source, edge, destination) row per edge whose both endpoints exist."""
    src = vertices.select(F.col("node_id").alias("src_id"), F.col("label").alias("src_label"),
                          F.col("name").alias("src_name"))
    dst = vertices.select(F.col("node_id").alias("dst_id"), F.col("label").alias("dst_label"),
                          F.col("name").alias("dst_name"))
    return (edges.join(src, "src_id").join(dst, "dst_id")
            .select("edge_id", "src_id", "src_label", "src_name", "rel_type", "role", "dst_id", "dst_label", "dst_name"))


def typed_edges(vertices: DataFrame, edges: DataFrame, rel_type: str, src_label: str, dst_label: str) -> DataFrame:
    """Edges of one type whose source and destination carry the given labels."""
    srcs = match_vertices(vertices, src_label).select(F.col("node_id").alias("src_id"))
    dsts = match_vertices(vertices, dst_label).select(F.col("node_id").alias("dst_id"))
    of_type = edges.filter(F.col("rel_type") == rel_type).select("edge_id", "src_id", "dst_id")
    return lookup_join(lookup_join(of_type, srcs, "src_id", "left_semi"), dsts, "dst_id", "left_semi")


def most_connected(edges: DataFrame, side: str = "src_id") -> int | None:
    """The node with the most edges on ``side``, ties by smaller id."""
    row = (edges.groupBy(side).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc(side)).limit(1).first())
    return None if row is None else row[0]


def co_neighbors(vertices: DataFrame, in_edges: DataFrame, start: int, out_edges: DataFrame | None = None) -> DataFrame:
    """Nodes sharing a target with ``start``: one row per node with the number of shared targets.

    ``in_edges`` start from the start node's kind (for co-actors, the same
    acting edges); ``out_edges`` are the edges whose sources are wanted.  The
    start's targets are found first, so the self-join never pairs two
    arbitrary nodes: only edges into those targets are read.
    """
    out_edges = in_edges if out_edges is None else out_edges
    targets = in_edges.filter(F.col("src_id") == start).select(F.col("dst_id")).distinct()
    reached = lookup_join(out_edges.filter(F.col("src_id") != start), targets, "dst_id", "left_semi")
    counts = reached.groupBy("src_id").agg(F.count_distinct("dst_id").alias("shared"))
    names = vertices.select(F.col("node_id").alias("src_id"), "name")
    return counts.join(names, "src_id").select(F.col("src_id").alias("node_id"), "name", "shared")


def detach_delete(vertices: DataFrame, edges: DataFrame, doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove ``doomed`` vertex ids together with every edge touching them."""
    ids = doomed.select("node_id").distinct()
    kept_vertices = lookup_join(vertices, ids, "node_id", "left_anti")
    kept_edges = lookup_join(edges, ids.withColumnRenamed("node_id", "src_id"), "src_id", "left_anti")
    kept_edges = lookup_join(kept_edges, ids.withColumnRenamed("node_id", "dst_id"), "dst_id", "left_anti")
    return kept_vertices, kept_edges


def add_vertices(vertices: DataFrame, named: DataFrame) -> DataFrame:
    """New vertices for the distinct ``label, name`` pairs that no vertex has, with ids above all others.

    Ids are dealt out as the rows are computed: write the result before using it twice.
    """
    unknown = named.select("label", "name").distinct().join(vertices, ["label", "name"], "left_anti")
    top = vertices.agg(F.coalesce(F.max("node_id"), F.lit(0))).first()[0]
    return unknown.select((F.monotonically_increasing_id() + F.lit(top + 1)).alias("node_id"), "label", "name",
                          F.lit(None).cast("string").alias("released"))


def match_endpoints(rows: DataFrame, sources: DataFrame, targets: DataFrame, on_source: list[str], on_target: list[str]) -> DataFrame:
    """Each row with every pair of a source and a target vertex that has its properties, as ``src_id`` and ``dst_id``.

    Rows without a match are left out; null properties match nothing.
    """
    src = sources.select(F.col("node_id").alias("src_id"), *on_source)
    dst = targets.select(F.col("node_id").alias("dst_id"), *on_target)
    return rows.join(dst, on_target).join(src, on_source)


def steps_from(start: int, members: DataFrame) -> DataFrame:
    """``src_id, steps``: the least number of shared targets that lead from ``start`` to each reachable source.

    Each round reaches one step further and reads only the edges next to the
    ids that the last one found. Rounds are as many as the longest chain is.
    """
    members = members.select("src_id", "dst_id").distinct().checkpoint()
    found = newest = members.filter(F.col("src_id") == start).select("src_id", F.lit(0).alias("steps")).distinct().checkpoint()
    for steps in count(1):
        if newest.isEmpty():
            return found
        targets = members.join(newest, "src_id", "left_semi").select("dst_id").distinct()
        near = members.join(targets, "dst_id", "left_semi").select("src_id").distinct()
        newest = near.join(found, "src_id", "left_anti").withColumn("steps", F.lit(steps)).checkpoint()
        found = found.unionByName(newest)

"""Jobs over the film property graph: load, match, traverse, delete, export and import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as G
from quarry.operators.relational import bag_differences
from quarry.session import run_dir, shared_dir
from quarry.sources import files as io
from quarry.tables import read_table

NODE_SCHEMA = "node_id bigint, label string, name string, released string"
EDGE_SCHEMA = "edge_id bigint, src_id bigint, dst_id bigint, rel_type string, role string"

FILM_GRAPH_LOAD_SQL = """
SELECT e.* FROM film_edges e
WHERE e.src_id IN (SELECT node_id FROM film_nodes) AND e.dst_id IN (SELECT node_id FROM film_nodes)
"""

FILM_TRIPLETS_SQL = """
SELECT e.edge_id, e.src_id, s.label AS src_label, s.name AS src_name, e.rel_type, e.role,
       e.dst_id, d.label AS dst_label, d.name AS dst_name
FROM film_edges e JOIN film_nodes s ON e.src_id = s.node_id JOIN film_nodes d ON e.dst_id = d.node_id
"""

_ACTING = """
WITH acts AS (
  SELECT e.src_id, e.dst_id FROM film_edges e
  JOIN film_nodes a ON e.src_id = a.node_id AND a.label = 'Actor'
  JOIN film_nodes m ON e.dst_id = m.node_id AND m.label = 'Movie'
  WHERE e.rel_type = 'ACTS_IN'
), start AS (
  SELECT src_id FROM acts GROUP BY src_id ORDER BY count(*) DESC, src_id LIMIT 1
), start_movies AS (
  SELECT DISTINCT dst_id FROM acts WHERE src_id = (SELECT src_id FROM start)
)
"""

CO_ACTORS_SQL = _ACTING + """
SELECT a.src_id AS node_id, n.name, count(DISTINCT a.dst_id) AS shared_movies
FROM acts a JOIN film_nodes n ON a.src_id = n.node_id
WHERE a.dst_id IN (SELECT dst_id FROM start_movies) AND a.src_id <> (SELECT src_id FROM start)
GROUP BY a.src_id, n.name
"""

ACTOR_DIRECTORS_SQL = _ACTING + """
SELECT e.src_id AS node_id, d.name, count(DISTINCT e.dst_id) AS movies
FROM film_edges e JOIN film_nodes d ON e.src_id = d.node_id AND d.label = 'Director'
WHERE e.rel_type = 'DIRECTS' AND e.dst_id IN (SELECT dst_id FROM start_movies)
GROUP BY e.src_id, d.name
"""

MATCH_MOVIES_BY_YEAR_SQL = """
SELECT node_id, name, released FROM film_nodes WHERE label = 'Movie' AND starts_with(released, '1999')
"""

DETACH_DELETE_OLD_MOVIES_SQL = """
WITH doomed AS (
  SELECT node_id FROM film_nodes
  WHERE label = 'Movie' AND released IS NOT NULL AND TRY_CAST(substr(released, 1, 4) AS INTEGER) < 1960
)
SELECT * FROM film_edges
WHERE src_id NOT IN (SELECT node_id FROM doomed) AND dst_id NOT IN (SELECT node_id FROM doomed)
"""

FILM_GRAPH_EXPORT_IMPORT_SQL = """
WITH kept AS (
  SELECT * FROM film_edges
  WHERE src_id IN (SELECT node_id FROM film_nodes) AND dst_id IN (SELECT node_id FROM film_nodes)
)
SELECT label AS dataset, count(*) AS rows_written, count(*) AS rows_read, true AS identical FROM film_nodes GROUP BY label
UNION ALL
SELECT rel_type, count(*), count(*), true FROM kept GROUP BY rel_type
"""


def film_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_nodes", ["node_id", "label", "name", "released"])


def film_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_edges", ["edge_id", "src_id", "dst_id", "rel_type", "role"])


def load_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(vertices, edges, dangling)`` with edges restricted to existing endpoints."""
    vertices = film_nodes(spark, base_dir)
    edges, dangling = G.split_dangling(vertices, film_edges(spark, base_dir))
    return vertices, edges, dangling


def film_graph_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the vertex table, the edge table and the dangling edges; return the edges."""
    vertices, edges, dangling = load_graph(spark, base_dir)
    out = run_dir(spark, "film_graph")
    io.write_parquet(vertices, f"{out}/vertices")
    io.write_parquet(edges, f"{out}/edges")
    io.write_parquet(dangling, f"{out}/dangling_edges")
    return spark.read.parquet(f"{out}/edges")


def film_triplets(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.triplets(film_nodes(spark, base_dir), film_edges(spark, base_dir))


def _acting(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame, int | None]:
    vertices = film_nodes(spark, base_dir)
    edges = film_edges(spark, base_dir)
    acts = G.typed_edges(vertices, edges, "ACTS_IN", "Actor", "Movie")
    return vertices, edges, acts, G.most_connected(acts)


def co_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actors sharing movies with the most prolific actor, with the number of shared movies."""
    vertices, _, acts, start = _acting(spark, base_dir)
    if start is None:
        return spark.createDataFrame([], "node_id bigint, name string, shared_movies bigint")
    return G.co_neighbors(vertices, acts, start).withColumnRenamed("shared", "shared_movies")


def actor_directors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors of the movies the most prolific actor appears in."""
    vertices, edges, acts, start = _acting(spark, base_dir)
    if start is None:
        return spark.createDataFrame([], "node_id bigint, name string, movies bigint")
    directs = G.typed_edges(vertices, edges, "DIRECTS", "Director", "Movie")
    return G.co_neighbors(vertices, acts, start, directs).withColumnRenamed("shared", "movies")


def match_movies_by_year(spark: SparkSession, base_dir: str, year: int = 1999) -> DataFrame:
    movies = G.match_vertices(film_nodes(spark, base_dir), "Movie", F.col("released").startswith(str(year)))
    return movies.select("node_id", "name", "released")


def detach_delete_old_movies(spark: SparkSession, base_dir: str, before: int = 1960) -> DataFrame:
    """Remove movies released before a year with every edge touching them; write the remaining nodes."""
    vertices = film_nodes(spark, base_dir)
    year = F.substring("released", 1, 4).try_cast("int")
    doomed = G.match_vertices(vertices, "Movie", F.col("released").isNotNull() & (year < before))
    kept_vertices, kept_edges = G.detach_delete(vertices, film_edges(spark, base_dir), doomed)
    out = run_dir(spark, "detach_delete")
    io.write_parquet(kept_vertices, f"{out}/vertices")
    return kept_edges


def export_graph(vertices: DataFrame, edges: DataFrame, folder: str) -> None:
    """One CSV dataset with header per vertex label and per edge type, in one job each."""
    io.write_csv(vertices, f"{folder}/nodes", partition_by=["label"])
    io.write_csv(edges, f"{folder}/edges", partition_by=["rel_type"])


def import_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild the vertex and edge tables from the exported folders."""
    vertices = io.read_csv(spark, f"{folder}/nodes", NODE_SCHEMA)
    edges = io.read_csv(spark, f"{folder}/edges", EDGE_SCHEMA)
    return vertices.select("node_id", "label", "name", "released"), edges.select(
        "edge_id", "src_id", "dst_id", "rel_type", "role")


def _compare(written: DataFrame, read: DataFrame, dataset: str) -> DataFrame:
    """Per dataset: rows written, rows read and whether the two bags are equal, in one pass."""
    w = written.groupBy(F.col(dataset).alias("dataset")).agg(F.count(F.lit(1)).alias("rows_written"))
    r = read.groupBy(F.col(dataset).alias("dataset")).agg(F.count(F.lit(1)).alias("rows_read"))
    diff = bag_differences(written, read)
    bad = diff.groupBy(F.col(dataset).alias("dataset")).agg(F.count(F.lit(1)).alias("differing"))
    return (w.join(r, "dataset", "full").join(bad, "dataset", "left")
            .select("dataset", F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
                    F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                    F.col("differing").isNull().alias("identical")))


def film_graph_export_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the loaded graph as CSV datasets, import it back and check that nothing was lost."""
    vertices, edges, _ = load_graph(spark, base_dir)
    folder = run_dir(spark, "film_graph_export")
    export_graph(vertices, edges, folder)
    back_vertices, back_edges = import_graph(spark, folder)
    return _compare(vertices, back_vertices, "label").unionByName(_compare(edges, back_edges, "rel_type"))


CREDIT_LABELS = {"ACTS_IN": "Actor", "DIRECTS": "Director"}

FILM_CREDITS_IMPORT_SQL = """
WITH c AS (
  SELECT *, CASE rel_type WHEN 'ACTS_IN' THEN 'Actor' ELSE 'Director' END AS label
  FROM film_credits WHERE rel_type IN ('ACTS_IN', 'DIRECTS')
)
SELECT c.credit_id, c.person_name, p.node_id AS known_src_id, c.rel_type, m.node_id AS dst_id, c.role
FROM c JOIN film_nodes m ON m.label = 'Movie' AND m.name = c.title AND m.released = c.released
LEFT JOIN film_nodes p ON p.label = c.label AND p.name = c.person_name
"""

ACTOR_SEPARATION_SQL = _ACTING.replace("WITH acts", "WITH RECURSIVE acts") + """
, links AS (SELECT DISTINCT a.src_id AS a, b.src_id AS b FROM acts a JOIN acts b ON a.dst_id = b.dst_id AND a.src_id <> b.src_id),
walk AS (
  SELECT src_id AS node_id, 0 AS steps FROM start
  UNION
  SELECT l.b, w.steps + 1 FROM walk w JOIN links l ON w.node_id = l.a WHERE w.steps < 12
)
SELECT n.node_id, n.name, CAST(min(w.steps) AS INTEGER) AS steps
FROM film_nodes n LEFT JOIN walk w USING (node_id) WHERE n.label = 'Actor' GROUP BY n.node_id, n.name
"""


def film_credits_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add delivered credits to the film graph: unknown people as nodes, then an edge for each person and film that match.

    The extended node and edge tables are written, and the credits that add no
    edge beside them. Returns the added edges; ``known_src_id`` is null for a new person.
    """
    vertices, edges = film_nodes(spark, base_dir), film_edges(spark, base_dir)
    credits = read_table(spark, base_dir, "film_credits", ["credit_id", "person_name", "rel_type", "title", "released", "role"])
    label = F.coalesce(*[F.when(F.col("rel_type") == rel_type, name) for rel_type, name in CREDIT_LABELS.items()])
    named = credits.withColumn("label", label).withColumnRenamed("person_name", "name")
    out = run_dir(spark, "film_credits")

    io.write_parquet(G.add_vertices(vertices, named.filter("label is not null")), f"{out}/new_people")
    people = spark.read.parquet(f"{out}/new_people").withColumn("known", F.lit(False))
    extended = vertices.withColumn("known", F.lit(True)).unionByName(people)
    movies = G.match_vertices(vertices, "Movie").select("node_id", F.col("name").alias("title"), "released")
    matched = G.match_endpoints(named, extended, movies, ["label", "name"], ["title", "released"])
    top = edges.agg(F.coalesce(F.max("edge_id"), F.lit(0))).first()[0]
    sources = extended.select(F.col("node_id").alias("src_id"), "known")
    io.write_parquet(matched.join(sources, "src_id").withColumn(
        "edge_id", F.monotonically_increasing_id() + F.lit(top + 1)), f"{out}/added")

    added = spark.read.parquet(f"{out}/added")
    io.write_parquet(extended.drop("known"), f"{out}/vertices")
    io.write_parquet(edges.unionByName(added.select(*edges.columns)), f"{out}/edges")
    io.write_parquet(credits.join(added.select("credit_id"), "credit_id", "left_anti"), f"{out}/set_aside")
    return added.select("credit_id", F.col("name").alias("person_name"), F.when(F.col("known"), F.col("src_id")).alias("known_src_id"),
                        "rel_type", "dst_id", "role")


def actor_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many shared films lead from the most prolific actor to every actor; null where none do."""
    shared_dir(spark)
    vertices, _, acts, start = _acting(spark, base_dir)
    actors = G.match_vertices(vertices, "Actor").select("node_id", "name")
    if start is None:
        return actors.withColumn("steps", F.lit(None).cast("int"))
    return actors.join(G.steps_from(start, acts).withColumnRenamed("src_id", "node_id"), "node_id", "left").select("node_id", "name", "steps")

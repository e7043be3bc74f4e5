"""Small inputs built here, with known answers, nulls, ties and malformed rows."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from quarry.functions.orders import split_orders
from quarry.functions.text import whitespace_words
from quarry.operators import graph as G
from quarry.operators import keyed as K
from quarry.operators import text as T
from quarry.operators.relational import intersect_by_key, quality_gate, remove_outliers, top_k
from quarry.operators.stats import symmetric_2x2_eigen
from quarry.operators.windows import prefix_sum
from quarry.plans.weblogs import content_size_stats


def test_remove_outliers_population_sigma(spark):
    ten = spark.createDataFrame([(float(v),) for v in [*range(1, 11), 1000]], "x double")
    assert sorted(r.x for r in remove_outliers(ten, "x").collect()) == [float(v) for v in range(1, 11)]
    nine = spark.createDataFrame([(float(v),) for v in [*range(1, 10), 1000]], "x double")
    assert remove_outliers(nine, "x").count() == 10
    flat = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert remove_outliers(flat, "x").count() == 0


def test_intersect_by_key_is_m_plus_n(spark):
    left = spark.createDataFrame([("elm", 7), ("elm", 7), ("oak", 1), ("yew", None), (None, 5)], "k string, v int")
    right = spark.createDataFrame([("elm", 9), ("yew", 6), ("yew", 8), ("ash", 2)], "k string, v int")
    got = Counter(tuple(r) for r in intersect_by_key(left, right, "k").collect())
    assert got == {("elm", 7): 2, ("elm", 9): 1, ("yew", None): 1, ("yew", 6): 1, ("yew", 8): 1}


def test_quality_gate(spark):
    rows = spark.createDataFrame([(1,)], "x int")
    assert quality_gate(rows, 10, 0).count() == 1
    assert quality_gate(rows, 10, 1).count() == 0


def test_content_size_stats_integer_mean(spark):
    sizes = spark.createDataFrame([(0,), (7,), (40,), (None,), (3,)], "bytes bigint")
    row = content_size_stats(sizes).first()
    assert (row.request_count, row.total_bytes, row.min_bytes, row.max_bytes, row.mean_bytes) == (5, 50, 0, 40, 10)
    empty = content_size_stats(spark.createDataFrame([], "bytes bigint")).first()
    assert empty.request_count == 0 and empty.total_bytes is None and empty.mean_bytes is None


def test_order_lines_valid_and_rejected(spark):
    # Made-up order lines, some deliberately malformed.
    lines = [
        "2026-03-02 09:30:05,1,352,IRUW,33,7.03,S",
        "2026-03-02 09:30:05, 1, 352, IRUW, 33, 7.03, S",
        "2026-03-02T09:30:05,1,352,IRUW,33,7.03,S",
        "2026-02-30 09:30:05,1,352,IRUW,33,7.03,B",
        "2026-03-02 09:30:05,1,352,IRUW,12.5,7.03,B",
        "2026-03-02 09:30:05,1,352,IRUW,33,n/a,B",
        "2026-03-02 09:30:05,1,352,IRUW,33,7.03,b",
        "2026-03-02 09:30:05,1,352,IRUW,33,7.03",
        "",
        "#~~~ heartbeat",
        "2026-03-02 09:30:06,2,35,,59,31.96,B",
        "2026-03-02 09:30:07,3,47,YBRR,31,12,B",
    ]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    ok, bad = split_orders(df)
    assert sorted(r.line_no for r in ok.collect()) == [0, 11]
    assert ok.count() + bad.count() == len(lines)
    first = ok.filter("line_no = 0").first()
    assert first.time == dt.datetime(2026, 3, 2, 9, 30, 5) and first.amount == 33 and first.price == 7.03


def test_whitespace_words_unicode_spaces(spark):
    df = spark.createDataFrame([("  Say say.\tthe　end  ",), ("",), (None,)], "v string")
    words = [r.w for r in df.select(F.explode(whitespace_words(F.col("v"))).alias("w")).collect()]
    assert words == ["Say", "say.", "the", "end"]


def test_sentences_span_lines(spark):
    lines = spark.createDataFrame(
        [(1, 1, "en", "One two. Three"), (1, 2, "en", "four five! ."), (1, 3, "en", "Six"), (2, 1, "en", "...")],
        "book_id bigint, line_no int, lang string, value string")
    got = sorted(r.words for r in T.sentence_pieces(lines, "book_id", "line_no", "value", ["lang"]).collect())
    assert got == [1, 2, 3]


def test_prefix_sum_blocks(spark):
    df = spark.createDataFrame([(1, i, i % 3) for i in range(50)], "g int, pos int, v int")
    out = {r.pos: r.s for r in prefix_sum(df, ["g"], "pos", "v", "s", block=7).collect()}
    running = 0
    for i in range(50):
        assert out[i] == running
        running += i % 3


def test_top_k_ties_broken_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "k string, n int")
    assert [(r.rank, r.k) for r in top_k(df, [F.desc("n"), "k"], 2).collect()] == [(1, "a"), (2, "b")]


def test_keyed_writes_null_sets_and_ties(spark):
    stamp = dt.datetime(2026, 1, 1)
    writes = spark.createDataFrame([
        (1, 7, stamp, "insert", ["a", "b"], "x", "y"),
        (2, 7, stamp, "update", ["b"], None, None),
        (2, 7, stamp, "update", ["b"], None, None),
        (3, 8, stamp, "update", ["a"], None, "q"),
    ], "write_id bigint, person_id bigint, written_at timestamp, kind string, set_columns array<string>, a string, b string")
    cur = {r.person_id: (r.a, r.b) for r in K.current_table(writes, "person_id", ["a", "b"], ["written_at", "write_id"]).collect()}
    assert cur == {7: ("x", None), 8: (None, None)}


def test_co_actors_on_small_film_graph(spark):
    # A made-up film graph: actor 1 is in all four films.
    nodes = spark.createDataFrame(
        [(10 + m, "Movie", f"M{m}", "1999") for m in range(4)]
        + [(1, "Actor", "Star", None), (2, "Actor", "B", None), (3, "Actor", "C", None), (4, "Actor", "D", None),
           (5, "Actor", "E", None), (6, "Director", "X", None), (7, "Director", "Y", None)],
        "node_id bigint, label string, name string, released string")
    acts = [(1, 10 + m) for m in range(4)] + [(2, 10), (3, 11), (4, 12), (5, 13), (5, 12), (12, 3)]
    edges = spark.createDataFrame(
        [(i, s, d, "ACTS_IN", None) for i, (s, d) in enumerate(acts)]
        + [(100, 6, 10, "DIRECTS", None), (101, 7, 11, "DIRECTS", None)],
        "edge_id bigint, src_id bigint, dst_id bigint, rel_type string, role string")
    acting = G.typed_edges(nodes, edges, "ACTS_IN", "Actor", "Movie")
    start = G.most_connected(acting)
    assert start == 1
    co = {r.node_id: r.shared for r in G.co_neighbors(nodes, acting, start).collect()}
    assert co == {2: 1, 3: 1, 4: 1, 5: 2}
    directs = G.typed_edges(nodes, edges, "DIRECTS", "Director", "Movie")
    assert {r.node_id for r in G.co_neighbors(nodes, acting, start, directs).collect()} == {6, 7}


def test_symmetric_eigen_sign_rule():
    (l1, a1, b1), (l2, a2, b2) = symmetric_2x2_eigen(2.0, 0.0, 1.0)
    assert (l1, a1, b1) == (2.0, 1.0, 0.0) and (l2, a2, b2) == (1.0, 0.0, 1.0)


def test_keyed_upsert_update_lookup(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "id int, name string, city string")
    rows = spark.createDataFrame([(2, "B", "Y", 1), (2, "BB", "YY", 2), (3, "c", "z", 1)], "id int, name string, city string, v int")
    up = {r.id: (r.name, r.city) for r in K.upsert(table, rows, ["id"], order="v").collect()}
    assert up == {1: ("a", "x"), 2: ("BB", "YY"), 3: ("c", "z")}
    changes = spark.createDataFrame([(1, None), (4, "q")], "id int, city string")
    upd = {r.id: (r.name, r.city) for r in K.update_by_key(table, changes, ["id"], ["city"]).collect()}
    assert upd == {1: ("a", None), 2: ("b", "y"), 4: (None, "q")}
    keys = spark.createDataFrame([(2,), (2,), (9,)], "id int")
    assert [tuple(r) for r in K.lookup_by_key(table, keys, ["id"], ["name"]).collect()] == [(2, "b")]


def test_flat_map_and_mergeable_aggregate(spark):
    from quarry.operators.udfs import flat_map_rows, mergeable_aggregate

    df = spark.createDataFrame([("a b",), ("",), ("c",)], "s string")
    out = flat_map_rows(df, lambda r: [{"w": w} for w in r["s"].split()], "w string")
    assert sorted(r.w for r in out.collect()) == ["a", "b", "c"]

    import pandas as pd

    nums = spark.createDataFrame([("k", 1.0), ("k", 2.0), ("j", 4.0), ("k", 3.0)], "key string, x double")

    def partial(batch):
        g = batch.groupby("key")["x"].agg(["sum", "count"]).reset_index()
        return g.rename(columns={"sum": "s", "count": "n"})

    def merge(states):
        return pd.DataFrame({"key": [states["key"].iloc[0]], "mean": [states["s"].sum() / states["n"].sum()]})

    means = mergeable_aggregate(nums, ["key"], "x", partial, merge, "key string, s double, n long", "key string, mean double")
    assert {r.key: r.mean for r in means.collect()} == {"k": 2.0, "j": 4.0}


def test_lexicon_expand_counts_repeats(spark):
    lex = spark.createDataFrame([
        ("car", 1, "synonym", "auto"), ("car", 2, "synonym", "auto"), ("car", 2, "synonym", "railcar"),
        ("car", 1, "hyponym", "cab")], "word string, sense_id int, relation string, target string")
    words = spark.createDataFrame([("car",), ("tree",)], "word string")
    got = {r.word: (r.targets, r.raw_count, r.distinct_count) for r in T.lexicon_expand(words, lex, "synonym").collect()}
    assert got == {"car": (["auto", "railcar"], 3, 2), "tree": ([], 0, 0)}


def test_next_in_order_blocks(spark):
    from quarry.operators.windows import next_in_order

    positions = [0, 3, 4, 9, 30, 31, 64]
    df = spark.createDataFrame([(g, p) for g in (1, 2) for p in positions], "g int, pos int")
    got = {(r.g, r.pos): r.nxt for r in next_in_order(df, ["g"], "pos", "nxt", block=8).collect()}
    for g in (1, 2):
        for a, b in zip(positions, positions[1:] + [None]):
            assert got[(g, a)] == b


def test_dense_index_across_partitions(spark):
    from quarry.operators.relational import dense_index

    df = spark.range(0, 20000).selectExpr("cast(id * 7 % 10007 as string) AS v")
    out = dense_index(df, "v", "i").orderBy("i").collect()
    values = sorted({str(x * 7 % 10007) for x in range(20000)})
    assert [r.v for r in out] == values and [r.i for r in out] == list(range(len(values)))


def test_bag_differences_counts_copies_and_nulls(spark):
    from quarry.operators.relational import bag_differences, bags_equal

    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (1, None)], "k int, v string")
    c = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    assert bags_equal(a, b)
    assert not bags_equal(a, c)
    assert sorted((r.k, r._diff) for r in bag_differences(a, c).collect()) == [(1, 1), (2, -1)]

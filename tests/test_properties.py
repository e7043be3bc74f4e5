"""Jobs without reference SQL: checked against brute force, exact round trips or held-out quality."""

import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.geodesy import vincenty_inverse
from quarry.plans import bike_models, bikes, documents, orders, radio, retail


def _n(base, table):
    return duckdb.sql(f"SELECT count(*) FROM '{base}/{table}.parquet'").fetchall()[0][0]


def test_bernoulli_sample_bounds_and_repeatable(spark, sf001):
    n = _n(sf001, "purchases")
    a = retail.purchase_sample_fraction(spark, sf001, 0.05, 7)
    b = retail.purchase_sample_fraction(spark, sf001, 0.05, 7)
    got = a.count()
    assert abs(got - 0.05 * n) <= 4 * math.sqrt(0.05 * 0.95 * n) + 3
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert a.exceptAll(retail.purchases(spark, sf001)).isEmpty()


def test_exact_sample_size_and_sub_bag(spark, sf001):
    n = _n(sf001, "purchases")
    a = retail.purchase_sample_exact(spark, sf001, 0.05, 3)
    assert a.count() == int(n * 0.05)
    assert a.exceptAll(retail.purchases(spark, sf001)).isEmpty()
    b = retail.purchase_sample_exact(spark, sf001, 0.05, 3)
    assert a.exceptAll(b).isEmpty()


def test_bike_split_disjoint_exhaustive_repeatable(spark, sf001):
    n = _n(sf001, "bike_hours")
    a = bike_models.bike_train_test_split(spark, sf001, seed=5)
    counts = {r["split"]: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts["train"] + counts["test"] == n
    assert abs(counts["train"] - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 3
    b = bike_models.bike_train_test_split(spark, sf001, seed=5)
    assert a.exceptAll(b).isEmpty()


def test_gradient_descent_matches_brute_force(spark, sf001):
    rows = duckdb.sql(f"SELECT temp, cnt FROM '{sf001}/bike_hours.parquet'").fetchnumpy()
    x, y = rows["temp"].astype(float), rows["cnt"].astype(float)
    w = b = 0.0
    expected = []
    for step in range(101):
        expected.append((step, w, b, float(np.mean((w * x + b - y) ** 2))))
        gw, gb = 2 * np.mean((w * x + b - y) * x), 2 * np.mean(w * x + b - y)
        w, b = w - 0.5 * gw, b - 0.5 * gb
    got = sorted(tuple(r) for r in bikes.bike_gradient_descent_trace(spark, sf001).collect())
    for g, e in zip(got, expected):
        assert g[0] == e[0] and np.allclose(g[1:], e[1:], rtol=1e-7)


def test_principal_axes_match_numpy(spark, sf001):
    rows = duckdb.sql(f"SELECT temp, hum FROM '{sf001}/bike_hours.parquet' WHERE temp IS NOT NULL AND hum IS NOT NULL").fetchnumpy()
    values, vectors = np.linalg.eigh(np.cov(np.vstack([rows["temp"], rows["hum"]])))
    got = sorted(bikes.bike_principal_axes(spark, sf001).collect())
    for comp, idx in ((1, 1), (2, 0)):
        v = vectors[:, idx]
        v = v if (v[0] > 0 or (v[0] == 0 and v[1] > 0)) else -v
        row = got[comp - 1]
        assert math.isclose(row["eigenvalue"], values[idx], rel_tol=1e-9)
        assert np.allclose([row["v_temp"], row["v_hum"]], v, atol=1e-9)


def test_vincenty_known_distances():
    # Flinders Peak to Buninyong, the standard test line of the method.
    d = vincenty_inverse(np.array([-37.95103342]), np.array([144.42486789]), np.array([-37.65282114]), np.array([143.92649554]))
    assert abs(d[0] - 54972.271) < 0.01
    quarter = vincenty_inverse(np.array([0.0]), np.array([0.0]), np.array([0.0]), np.array([90.0]))
    assert abs(quarter[0] - 6378137.0 * math.pi / 2) < 1.0


def test_contact_distances_against_brute_force(spark, sf001):
    rows = duckdb.sql(f"""SELECT contact_id, contactlat, contactlong, mylat, mylong FROM '{sf001}/radio_contacts.parquet'
                          WHERE contactlat IS NOT NULL AND contactlong IS NOT NULL AND mylat IS NOT NULL AND mylong IS NOT NULL""").fetchnumpy()
    d = vincenty_inverse(rows["contactlat"], rows["contactlong"], rows["mylat"], rows["mylong"])
    m, s = d.mean(), d.std()
    keep = {int(i): v for i, v, ok in zip(rows["contact_id"], d, np.abs(d - m) < 3 * s) if ok}
    got = {r["contact_id"]: r["distance_m"] for r in radio.contact_distances(spark, sf001).collect()}
    assert set(got) == set(keep)
    assert all(abs(got[k] - keep[k]) <= max(1e-3 * keep[k], 100) for k in keep)


def test_hashed_term_counts_sum_and_share_buckets(spark, sf001):
    tf = documents.document_hashed_term_counts(spark, sf001)
    assert tf.filter(F.aggregate("tf", F.lit(0.0), lambda a, v: a + v) != F.col("n_tokens")).isEmpty()
    assert tf.filter(F.size("tf") != 100).isEmpty()


def test_symbol_codes_non_negative_and_fixed(spark, sf001):
    a = orders.symbol_hash_codes(spark, sf001)
    assert a.filter(F.col("code") < 0).isEmpty()
    assert a.exceptAll(orders.symbol_hash_codes(spark, sf001)).isEmpty()


def test_word_vectors_vocabulary_and_quality(spark, sf001):
    vocab = duckdb.sql(rf"""SELECT word FROM (SELECT unnest(regexp_extract_all(lower(value), '\p{{L}}+')) AS word
                           FROM '{sf001}/book_lines.parquet') GROUP BY word HAVING count(*) >= 5""").fetchall()
    vectors = documents.train_word_vectors(spark, sf001)
    rows = {r["word"]: np.asarray(r["vector"], dtype=float) for r in vectors.collect()}
    assert set(rows) == {w for (w,) in vocab}
    assert all(len(v) == 100 and np.isfinite(v).all() for v in rows.values())
    frequent = [w for (w,) in duckdb.sql(rf"""SELECT word FROM (SELECT unnest(regexp_extract_all(lower(value), '\p{{L}}+')) AS word
                FROM '{sf001}/book_lines.parquet') GROUP BY word ORDER BY count(*) DESC, word LIMIT 20""").fetchall()]
    unit = {w: v / max(np.linalg.norm(v), 1e-12) for w, v in rows.items()}
    words = sorted(unit)
    table = np.stack([unit[w] for w in words])
    near = np.mean([np.sort(table @ unit[w])[-11:-1].mean() for w in frequent])
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, len(words), (2000, 2))
    assert near > (table[pairs[:, 0]] * table[pairs[:, 1]]).sum(axis=1).mean() + 0.1


def test_saved_model_predicts_the_same(spark, sf001):
    out = bike_models.bike_model_save_reload(spark, sf001)
    assert out.count() > 0 and out.filter(F.col("prediction_before") != F.col("prediction_after")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_external_program_and_directory(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    piped = radio.external_program_rows(spark, base)
    assert piped.count() == _n(base, "radio_contacts")
    assert piped.filter(F.col("line").rlike("[a-z]")).isEmpty()
    found = radio.contact_enrichment(spark, base)
    assert found.filter(F.col("country").isNull() | (F.col("country") == "")).isEmpty()

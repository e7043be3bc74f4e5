"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.spelling import spelling_variants, word_runs


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [(-counts[other], other) for other in counts if near(word, other)]
        best = min(others, default=None)
        if best and -best[0] >= 5 * n:
            forms[word] = best[1]
        rows[word] = len(others)
    def root(word):
        return root(forms[word]) if word in forms else word
    return {(word, forms.get(word), root(word), n, rows[word], counts.get(forms.get(word))) for word, n in counts.items()}


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(250)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "bookkeeper", "bokkeeper"]
    chain = {"letters": 3000, "leters": 600, "letrs": 100, "leterz": 110, "lettersz": 20, "lettersy": 600, "settersy": 5}
    rows = [word for word in words for _ in range(rng.choice([1, 4, 5, 6, 30, 200]))] + [word for word, n in chain.items() for _ in range(n)]
    docs = spark.createDataFrame([(word, 1, "x") for word in [*rows, None, ""]], "word string, n int, head string").repartition(6)
    counts = {word: n for word, n in Counter(rows).items() if n >= 5 and len(word) >= 6}
    found = [tuple(row) for row in spelling_variants(docs).collect()]
    assert len(found) == len(counts)
    assert set(found) == expected(counts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "The LIBRARY's Élégance, x_abcdefg 12short3 ÀÉÎõüß", "x"), (2, None, "x"), (3, "", None)], "doc_id long, text string, word string")
    assert sorted(tuple(row) for row in word_runs(docs).collect()) == sorted(
        (1, word) for word in ["library", "Élégance", "abcdefg", "ÀÉÎõüß"])


def test_empty_table(spark):
    assert spelling_variants(spark.range(0).select(F.lit("word").alias("word"))).count() == 0

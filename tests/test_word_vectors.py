"""Word associations and their factors against plain numpy, on lines made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from quarry.operators.word_vectors import association_weights, word_vectors


def test_associations_count_pairs_within_the_window(spark):
    rng = random.Random(3)
    lines = [[rng.choice("aabbcdefgh") for _ in range(rng.randrange(12))] for _ in range(60)] + [["rare", "a"], [], ["alone"], ["alone"]]
    seen = Counter(word for line in lines for word in line)
    met = Counter()
    for line in lines:
        for i, word in enumerate(line):
            for other in line[i + 1:i + 4]:
                if seen[word] > 1 and seen[other] > 1:
                    met[word, other] += 1
                    met[other, word] += 1
    sums = Counter()
    for (word, _), n in met.items():
        sums[word] += n
    expected = {(word, word): 1.0 for word in seen if seen[word] > 1}
    for (word, other), n in met.items():
        weight = math.log(n * sum(sums.values()) / sums[word] / sums[other])
        if weight > 0:
            expected[word, other] = expected.get((word, other), 0) + weight
    found = association_weights(spark.createDataFrame([(line,) for line in lines], "tokens array<string>"), "tokens", 3, 2).collect()
    assert {(r.word, r.other): r.weight for r in found} == pytest.approx(expected)


def test_vectors_are_the_strongest_directions(spark):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(30, 30)))[0][:, :4]
    table = basis @ np.diag([50.0, 20.0, 8.0, 3.0]) @ basis.T
    rows = [(f"w{i}", f"w{j}", float(table[i, j])) for i in range(30) for j in range(30)]
    weights = spark.createDataFrame(rows, "word string, other string, weight double")
    for size in (4, 40):
        vectors = {r.word: r.vector for r in word_vectors(weights, size).collect()}
        found = np.array([vectors[f"w{i}"] for i in range(30)])
        assert np.allclose(found @ found.T, table, atol=1e-3)


def test_no_words_give_no_vectors(spark):
    lines = spark.createDataFrame([(None,), ([],)], "tokens array<string>")
    assert word_vectors(association_weights(lines, "tokens"), 3).isEmpty()

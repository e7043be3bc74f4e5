"""Dataset manifests against a plain recursive tree, on rows made up for the test."""

import hashlib
import random

import pytest

from quarry.llm.manifest import merkle_manifest

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, copied string, tree long, size string, leaf int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k:k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def path_of(levels, at):
    path = []
    for nodes in levels[:-1]:
        run = range(at - at % 8, min(at - at % 8 + 8, len(nodes)))
        path.append(([nodes[k] for k in run if k < at], [nodes[k] for k in run if k > at]))
        at //= 8
    return path


def expected(rows):
    langs = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: sorted((row[0] is not None, row[0] or 0, leaf_of(row[:3]), leaf_of((*row[:2], row[3]))) for row in rows if row[1] == lang)
              for lang in langs}
    trees = [levels_of([leaf[2] for leaf in leaves[lang]]) for lang in langs]
    top = levels_of([tree[-1][0] for tree in trees])
    found = []
    for number, lang in enumerate(langs):
        for at, (known, doc_id, leaf, copied) in enumerate(leaves[lang]):
            path = path_of(trees[number], at) + path_of(top, number)
            folded = copied
            for left, right in path:
                folded = sha(*left, folded, *right)
            found.append((doc_id if known else None, leaf, trees[number][-1][0], top[-1][0],
                          sha(*[s for left, right in path for s in left + right]), folded, folded == top[-1][0]))
    return found


@pytest.mark.parametrize("sizes", [{"de": 4200, None: 9, "": 1, "é": 65, "zz": 8}, {"only": 1}, {f"l{n}": 2 for n in range(70)}])
def test_equals_a_plain_tree(spark, sizes):
    rng = random.Random(5)
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Ünï\ncode 👍", "Some Words", "long " * 5000 if len(rows) % 500 == 0 else "short"])
            copied = text.lower() if text and rng.random() < 0.3 else text
            rows.append((len(rows) * 7 % 10007 if rng.random() < 0.99 else None, lang, text, copied, 1, "x", 2))
    rows += rows[:2]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(row) for row in merkle_manifest(docs, FIELDS, ["doc_id", "lang", "copied"]).collect()]
    order = lambda row: tuple((value is None, value or 0) for value in row)
    assert sorted(found, key=order) == sorted(expected(rows), key=order)


def test_empty_table(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), FIELDS, FIELDS).count() == 0

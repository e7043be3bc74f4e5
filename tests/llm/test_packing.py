"""Packed sequences against the tokenizer library and the fewest sequences possible, on texts made up for the test."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import Plan, pack_documents

SCHEMA = "doc_id long, text string, place long, size int, sums string"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_all_ids_and_fill_sequences_without_gaps(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choice(["cat", "Überraschung", "two,", "3.5", "it's"]) for _ in range(rng.choice([1, 4, 9, 20, 63, 64, 65, 300])))
             for _ in range(150)]
    texts += [None, "", " \n\t", "a<|endoftext|>b", "x\ty\r\nz", "word " * 64, "word " * 127]
    rows = [(i if i % 50 else None, text, 1, 2, "x") for i, text in enumerate(texts)]
    rows += rows[:3]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(4), vocabulary(), 1, capacity=64).collect()

    library = Tokenizer.from_file(vocabulary())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.update((doc_id, at // 64, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for at in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 64
    assert len(sequences) <= -(-sum(r.length for r in found) // 64) + 2


@pytest.mark.parametrize("lengths", [[4096] * 5, [3000, 1096] * 40, [2049] * 9, [1] * 5000, [1400, 1348, 1348] * 30 + [700] * 10, []])
def test_plan_needs_the_fewest_sequences(lengths):
    fewest = max(-(-sum(lengths) // 4096), sum(n > 2048 for n in lengths))
    assert Plan(Counter(lengths), 4096, 512, 1024).opened == fewest


def test_plan_is_close_to_the_fewest_and_does_not_grow_with_the_pieces():
    rng = random.Random(2)
    counts = Counter(min(4096, max(1, int(rng.lognormvariate(6.5, 1)))) for _ in range(30000))
    plan = Plan(counts, 4096, 512, 1024)
    assert plan.opened * 4096 <= 1.005 * sum(length * n for length, n in counts.items())
    larger = Plan({length: 1_000_000 * n for length, n in counts.items()}, 4096, 512, 1024)
    assert len(larger.runs) <= 2 * len(plan.runs)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), vocabulary(), 1).count() == 0

"""Pack tokenized documents into as few training sequences of fixed capacity as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import encoded
from quarry.operators.windows import number_rows, saved


def fullest(sizes: list[int], room: int) -> list[int]:
    """Which of ``sizes`` together fill ``room`` best, by their places in the list."""
    last = np.full(room + 1, -1)
    last[0] = len(sizes)
    for at, size in enumerate(sizes):
        new = np.flatnonzero((last[:max(0, room + 1 - size)] >= 0) & (last[size:] < 0))
        last[new + size] = at
    fill, chosen = int(np.flatnonzero(last >= 0)[-1]), []
    while fill:
        chosen.append(int(last[fill]))
        fill -= sizes[chosen[-1]]
    return chosen


class Plan:
    """Where pieces go, told by their lengths alone.

    Equal pieces are alike, so the plan deals in runs: ``count`` pieces of one
    length go to consecutive sequences, ``each`` to a sequence, all at the same
    offset. Its size depends on the capacity, not on the number of pieces.
    """

    def __init__(self, counts: dict[int, int], capacity: int, groups: int, small: int):
        self.capacity, self.left, self.opened = capacity, dict(counts), 0
        lengths = sorted(counts)
        self.next = dict(zip(lengths, np.cumsum([0, *[counts[length] for length in lengths]]).tolist()))
        self.runs: list[tuple[int, int, int, int, int]] = []  # place of the first piece, sequence, each, offset, length
        # Sequences with room left: those that follow each other and have equal room, by room.
        self.rooms: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences
        self.pack_large([length for length in reversed(lengths) if length > small], groups)
        for length in reversed(lengths):
            if length <= small:
                self.best_fit(length)
        self.runs.sort()

    def put(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.runs.append((self.next[length], sequence, each, offset, length))
        self.next[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.opened += count
        return self.opened - count

    def pack_large(self, lengths: list[int], groups: int) -> None:
        """Group large pieces, longest first, into groups of equal number, and round their lengths up to the longest.

        With so few lengths, the fullest combination that holds the longest piece
        left is found exactly, and serves as often as its pieces last. The true
        pieces then take the places of the rounded ones.
        """
        share = max(1, -(-sum(self.left[length] for length in lengths) // groups))
        pools: list[list[int]] = []
        held = share
        for length in lengths:
            if held >= share:
                pools.append([])
                held = 0
            pools[-1].append(length)
            held += self.left[length]
        while pools:
            sizes = [pool[0] for pool in pools]
            stock = [sum(self.left[length] for length in pool) for pool in pools]
            room = self.capacity - sizes[0]
            copies = [at for at, size in enumerate(sizes) for _ in range(min(stock[at] - (at == 0), room // size))]
            chosen = [0, *[copies[k] for k in fullest([sizes[at] for at in copies], room)]]
            times = min(stock[at] // chosen.count(at) for at in set(chosen))
            alike = [(self.open(times), times, 0)]
            for at in chosen:
                alike = self.substitute(pools[at], alike)
            for sequence, count, used in alike:
                insort(self.rooms, (self.capacity - used, sequence, count))
            pools = [pool for pool in pools if pool]

    def substitute(self, pool: list[int], alike: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Add the longest pieces of a group to sequences, one to each; those of equal use so far stay together."""
        after = []
        for sequence, count, used in alike:
            while count:
                length = pool[0]
                some = min(count, self.left[length])
                self.put(length, some, sequence, 1, used)
                after.append((sequence, some, used + length))
                sequence, count = sequence + some, count - some
                if not self.left[length]:
                    pool.pop(0)
        return after

    def best_fit(self, length: int) -> None:
        """Put all pieces of a length where they leave the least room; open sequences when none has enough."""
        while self.left[length]:
            at = bisect_left(self.rooms, (length, 0, 0))
            if at == len(self.rooms):
                count = -(-self.left[length] // (self.capacity // length))
                self.rooms.append((self.capacity, self.open(count), count))
            room, sequence, count = self.rooms.pop(at)
            each = min(room // length, self.left[length])
            full = min(count, self.left[length] // each)
            self.put(length, full * each, sequence, each, self.capacity - room)
            insort(self.rooms, (room - each * length, sequence, full))
            if full < count:
                insort(self.rooms, (room, sequence + full, count - full))


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                   groups: int = 512, small_share: float = 1 / 4) -> DataFrame:
    """Token ids of every text, each text closed by ``end_id``, packed into sequences of at most ``capacity`` ids.

    Only longer texts are cut, into pieces of ``capacity`` ids and a shorter last
    one. Pieces above ``small_share`` of the capacity are packed by linear
    grouping into ``groups`` lengths; the small ones then fill the gaps by best fit.

    The plan needs only the number of pieces of each length, ``capacity`` rows at
    most. Pieces are numbered in order of their length, and each finds its
    sequence from its number, so no shuffle or join follows.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, where
    the checksum is of the piece's ids as little-endian unsigned 32-bit integers.
    Null and empty texts are pieces of one id. Repeated rows are packed each.
    """
    closed = lambda ids: np.append(ids, np.uint32(end_id)).astype("<u4")
    sums = lambda encoder, ids: [zlib.crc32(closed(ids)[at:at + capacity].tobytes()) for at in range(0, len(ids) + 1, capacity)]
    texts = encoded(docs, vocabulary, id_col, text_col, {"size": ("long", lambda encoder, ids: len(ids) + 1), "sums": ("array<long>", sums)})
    start = F.col("piece").cast("long") * capacity
    pieces = (saved(texts, "pieces").select("doc_id", "size", F.posexplode("sums").alias("piece", "ids_crc32"))
              .select("doc_id", "piece", start.alias("start"), F.least(F.lit(capacity), F.col("size") - start).cast("long").alias("length"), "ids_crc32"))
    placed = number_rows(pieces, [], ["length", "doc_id", "piece", "ids_crc32"], "place")
    counts = dict(placed.groupBy("length").count().collect())
    plan = Plan(counts, capacity, groups, int(capacity * small_share))
    first, sequence, each, offset, length = np.array(plan.runs, dtype=np.int64).reshape(-1, 5).T

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch.pop("place").to_numpy()
            run = np.searchsorted(first, own, side="right") - 1
            number = own - first[run]
            yield batch.assign(sequence_id=sequence[run] + number // each[run], offset=offset[run] + number % each[run] * length[run])

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in pieces.schema)
    return placed.mapInPandas(place, f"{kinds}, sequence_id long, offset long")

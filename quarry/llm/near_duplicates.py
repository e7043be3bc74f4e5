"""Near copies: a Jaccard self-join of shingle sets over a tree of token-group counts."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import id_and_text, join_groups, text_groups
from quarry.llm.shingles import hash_words, shingle_sets
from quarry.session import run_dir, shared_dir

# Shingles and words are counted in so many cells each to tell common ones from rare ones; the counts travel in slices.
CELL_BITS, WORD_BITS, SLICES = 20, 18, 80
# Bits that tell whether a shingle may be in two sets.
FILTER_BITS = 24
# Shingles, with a fixed share for each set, that one task compares at a time.
BLOCK_WEIGHT, SET_WEIGHT = 2_000_000, 64
LEAF = 16
# Stands for a null id where pandas would turn a column with nulls into fractions.
NO_ID = -(1 << 63)


def cells(hashes: np.ndarray, bits: int = CELL_BITS) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def describe_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and digest of each text's set; then, once per task, the shingles and words in each cell.

    Counts are kept as logarithms in one byte each.
    """
    shingles, words = np.zeros(1 << CELL_BITS), np.zeros(1 << WORD_BITS)
    for batch in batches:
        for part in text_groups(batch):
            hashed, bounds = hash_words(part["text"].tolist())
            sets = shingle_sets(hashed, bounds)
            words += np.bincount(cells(hashed, WORD_BITS), minlength=len(words))
            shingles += np.bincount(cells(np.concatenate(sets)), minlength=len(shingles))
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets], "slice": None, "counts": None,
                                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]})
    if words.any():
        counts = np.round(8 * np.log2(np.concatenate([shingles, words]) + 1)).astype(np.uint8)
        yield pd.DataFrame({"doc_id": None, "n_shingles": None, "digest": None, "slice": range(SLICES),
                            "counts": [part.tobytes() for part in np.split(counts, SLICES)]})


def commonness(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How common the shingles and the words of each cell are, in two tables of fixed size.

    A cell of shingles stands out if it has far more than the average, as a passage
    has that many texts share; others are 0. Any tables that all sets share give the
    same links, only the work differs.
    """
    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.exp2(np.frombuffer(counts, dtype=np.uint8) / 8) - 1 for counts in part["counts"])
        return pd.DataFrame({"slice": part["slice"][:1], "counts": [total.astype("<f4").tobytes()]})

    rows = described.filter("slice is not null").groupBy("slice").applyInPandas(add, "slice int, counts binary").collect()
    if not rows:
        return np.zeros(1 << CELL_BITS, dtype=np.uint8), np.zeros(1 << WORD_BITS, dtype=np.uint8)
    counts = np.frombuffer(b"".join(bytes(row.counts) for row in sorted(rows, key=lambda row: row.slice)), dtype="<f4")
    shingles, words = counts[:1 << CELL_BITS], counts[1 << CELL_BITS:]
    usual = shingles.mean()
    above = np.maximum(0, shingles - usual - 3 * np.sqrt(usual + 1))
    return np.round(8 * np.log2(above + 1)).astype(np.uint8), np.round(8 * np.log2(words + 1)).astype(np.uint8)


def rare_shingles(shingles: np.ndarray, costs: np.ndarray, common: np.ndarray, similarity: float) -> np.ndarray:
    """The rarest shingles, as many as any two similar sets must have one of in common.

    Those in common passages come last, then those of frequent words.
    """
    count = len(shingles) - int(np.ceil(similarity * len(shingles) - 1e-9)) + 1
    return shingles[np.lexsort((shingles, costs, common[cells(shingles)]))[:count]]


def meeting_filter(shared: DataFrame) -> np.ndarray:
    """Bits of the cells that hold a shared shingle, 64 to a number: a table of fixed size that spares the others a shuffle."""
    cell = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    words = shared.select(F.shiftright(cell, 6).alias("word"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - FILTER_BITS}) & 63 as int))").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for row in words.collect():
        found[row.word] = row.bits
    return found.view(np.uint64)


class CountTree:
    """Sets as points, a coordinate for each group of tokens that counts the set's tokens in it.

    A node's box is the largest count of its points in each group. No point below it
    shares more tokens with a set than the sum of the smaller of the set's count and
    the box's. Points are packed by halving them along the group that varies most.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, members: np.ndarray | None = None):
        self.members = np.arange(len(points)) if members is None else members
        own = points[self.members]
        self.box, self.smallest, self.parts = own.max(axis=0), sizes[self.members].min(), []
        if len(self.members) > LEAF:
            order = np.argsort(own[:, np.argmax(np.var(own, axis=0))], kind="stable")
            self.parts = [CountTree(points, sizes, self.members[half]) for half in np.array_split(order, 2)]

    def search(self, points: np.ndarray, sizes: np.ndarray, queries: np.ndarray, share: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each member with the queries that may share enough tokens with it; ``share`` is of both sizes together."""
        queries = queries[queries < self.members.max()]
        bound = np.minimum(points[queries], self.box).sum(axis=1)
        queries = queries[bound >= share * (sizes[queries] + self.smallest) - 1e-6]
        if len(queries) and self.parts:
            for part in self.parts:
                yield from part.search(points, sizes, queries, share)
        elif len(queries):
            for member in self.members:
                before = queries[queries < member]
                bound = np.minimum(points[before], points[member]).sum(axis=1)
                yield member, before[bound >= share * (sizes[before] + sizes[member]) - 1e-6]


def coarse_point(shingles: np.ndarray) -> bytes:
    """Tokens in each of a few groups, about three to a group, as one byte each; 255 stands for any larger number."""
    bits = int(np.clip(np.ceil(np.log2(len(shingles) / 4 + 1)), 6, 16))
    return np.minimum(255, np.bincount(cells(shingles, bits), minlength=1 << bits)).astype(np.uint8).tobytes()


def alike(points: list[bytes]) -> np.ndarray:
    """Points with as many groups as the shortest has, adding up neighbours of the others."""
    width = min(map(len, points))
    return np.array([np.frombuffer(p, dtype=np.uint8).reshape(width, -1).sum(axis=1, dtype=np.int32) for p in points])


def may_link(coarse: list[bytes], sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether each set may be similar to any other one, by its coarse point."""
    found, points = np.array([b"\xff" in point for point in coarse]), alike(coarse)
    for member, queries in CountTree(points, sizes).search(points, sizes, np.arange(len(points)), similarity / (1 + similarity)):
        found[queries] = True
        found[member] |= len(queries) > 0
    return found


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each block in turn, from batches that are sorted by block and may end within one."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = rows[["block", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(rows) else np.zeros(0, dtype=int)
        for start, end in zip(starts[:-1], starts[1:]):
            yield rows[start:end]
        held = rows[starts[-1]:] if len(starts) else None
    if held is not None:
        yield held


def link_block(sets: list[np.ndarray], similarity: float) -> list[int]:
    """For each set, the first set that it is linked with through any number of links."""
    sizes = np.array([len(s) for s in sets])
    bits = int(np.clip(np.ceil(np.log2(2 * sizes.mean())), 4, 14))
    points = np.array([np.bincount(cells(s, bits), minlength=1 << bits) for s in sets], dtype=np.int32)
    leaders = list(range(len(sets)))

    def leader(member: int) -> int:
        while leaders[member] != member:
            leaders[member] = member = leaders[leaders[member]]
        return member

    for member, queries in CountTree(points, sizes).search(points, sizes, np.arange(len(sets)), similarity / (1 + similarity)):
        for query in queries:
            a, b = leader(int(member)), leader(int(query))
            if a != b:
                one, other = sets[member], sets[query]
                shared = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
                if shared >= similarity * (len(one) + len(other) - shared) - 1e-9:
                    leaders[max(a, b)] = min(a, b)
    return [leader(member) for member in range(len(sets))]


def connected(edges: DataFrame) -> DataFrame:
    """``doc_id, component``: the smallest id that each id of ``a, b`` edges reaches.

    Every round points each id's larger neighbours, then its smaller ones, at the
    smallest id around it, until nothing changes. Ids alone are moved.
    """
    shared_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = join_groups(both.filter("b > a"), least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = join_groups(larger, least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge")).select("edge.*")
        edges = smaller.filter("a <> b").distinct().checkpoint()
    return edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more, also through others.

    1. Equal sets are one from here on, told by a 128-bit digest.
    2. Two similar sets share one of their rarest shingles. All sets with such a
       shingle join the block of the smallest id among them, once per block, so any
       two that may be linked meet. Heavy blocks are cut into slices that meet in pairs.
    3. In a block, a tree over counts of token groups finds the pairs that may share
       enough shingles, first with few groups to leave out the sets that are like no
       other, then with many. These are compared exactly, unless they are linked already.
    4. Links of all blocks are connected.

    Returns ``doc_id, n_shingles, component_id``: the smallest id that a document is
    linked with. Null and empty texts, and those without words, have no shingles and
    are linked with nothing. Repeated rows are each returned, with equal results.
    A row without an id joins the group of an equal text, but links nothing itself.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")
    texts = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    described = saved(texts.mapInPandas(describe_sets, "doc_id long, n_shingles long, digest binary, slice int, counts binary"), "sets")
    common, frequent = commonness(described)
    sets = described.filter("slice is null").select("doc_id", "n_shingles", "digest")
    firsts = sets.filter((F.col("n_shingles") > 0) & (F.col("doc_id") != NO_ID)).groupBy("digest").agg(F.min("doc_id").alias("first_id"))

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch):
                words, bounds = hash_words(part["text"].tolist())
                found = shingle_sets(words, bounds, frequent[cells(words, WORD_BITS)].astype(np.int64))
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(s) for s, _ in found],
                                    "point": [coarse_point(s) for s, _ in found], "rare": [
                    rare_shingles(s, costs, common, similarity).view(np.int64) for s, costs in found]})

    keys = saved(texts.mapInPandas(rare, "doc_id long, n_shingles long, point binary, rare array<long>").join(
        firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi"), "keys")
    members = keys.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    shared = members.groupBy("shingle").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last")).filter("block < last").drop("last")
    shared = saved(shared, "shared")
    may_meet = meeting_filter(shared)

    @F.pandas_udf("array<long>")
    def meeting(rare: pd.Series) -> pd.Series:
        def kept(shingles: np.ndarray) -> np.ndarray:
            cell = cells(shingles.view(np.uint64), FILTER_BITS)
            return shingles[(may_meet[cell >> 6] >> (cell & 63).astype(np.uint64)) & np.uint64(1) > 0]

        return rare.map(kept)

    members = keys.select("doc_id", "n_shingles", F.explode(meeting("rare")).alias("shingle"))
    blocks = saved(join_groups(members, shared, "shingle").select("block", "doc_id", "n_shingles").distinct(), "blocks")

    # Similar sets have similar sizes, so they are in the same band of sizes or in neighbouring ones. A block is
    # cut into bands, each with the sets of the band below as guests, and needs no part that holds guests alone, as
    # they meet in their own band. Two parts that get the same hash are one, which does no harm.
    band = F.floor(F.log("n_shingles") / (-1.001 * np.log(similarity)))
    banded = blocks.select("doc_id", "n_shingles", F.inline(F.array(*[
        F.struct(F.xxhash64("block", band + guest).alias("block"), F.lit(guest).alias("guest")) for guest in (0, 1)])))
    weights = banded.groupBy("block").agg(
        F.count("doc_id").alias("members"), F.sum("guest").alias("guests"),
        F.ceil(F.sum(F.col("n_shingles") + SET_WEIGHT) / BLOCK_WEIGHT).cast("int").alias("slices"),
    ).filter("members > 1 and members > guests").select("block", "slices")
    own = F.pmod(F.xxhash64("doc_id"), "slices").cast("int")
    dealt = join_groups(banded, weights, "block").withColumn("own", own).select("block", "doc_id", F.inline(F.transform(
        F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.repartition("block", "i", "j").sortWithinPartitions("block", "i", "j", "doc_id")

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_blocks(batches):
            yield block.loc[may_link(block["point"].tolist(), block["n_shingles"].to_numpy(), similarity), ["block", "i", "j", "doc_id"]]

    close = saved(in_blocks(dealt.join(keys.select("doc_id", "n_shingles", "point"), "doc_id")).mapInPandas(
        look, "block long, i int, j int, doc_id long"), "close")

    # Packed texts are what moves to the blocks: a third of the bytes of their hashed shingles.
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [zlib.compress(text.encode("utf-8", "surrogatepass")) for text in batch["text"]]})

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch, 500_000):
                texts = [zlib.decompress(text).decode("utf-8", "surrogatepass") for text in part["text"]]
                yield part.drop(columns="text").assign(shingles=shingle_sets(*hash_words(texts)))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_blocks(unpacked(batches)):
            ids = block["doc_id"].to_numpy()
            edges = pd.DataFrame({"a": ids, "b": ids[link_block(block["shingles"].tolist(), similarity)]})
            yield edges[edges["a"] != edges["b"]]

    # A saved table of ids, so that Spark may broadcast it, if it is small, instead of moving all texts.
    wanted = saved(close.select("doc_id").distinct(), "wanted")
    sets_again = texts.join(wanted, "doc_id", "left_semi").mapInPandas(packed, "doc_id long, text binary")
    links = in_blocks(close.join(sets_again, "doc_id")).mapInPandas(link, "a long, b long")
    groups = firsts.join(connected(links).withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return join_groups(sets, groups, "digest", "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
        F.coalesce("component_id", F.nullif("doc_id", F.lit(NO_ID))).alias("component_id"))

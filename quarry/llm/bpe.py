"""Byte-pair encoding with word ends: texts to token ids and back."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from quarry.llm.common import id_and_text

ARROW = {"array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()), "long": pa.int64(), "string": pa.string()}
NONE = np.iinfo(np.int64).max
PLACE_BITS = 32
# Words that a worker remembers, and characters that it encodes at a time.
MOST_WORDS, MOST_CHARS = 400_000, 1_000_000


class Encoder:
    """A vocabulary file of the ``tokenizers`` library whose model is BPE over bytes with a word-end suffix.

    The library normalises and splits the text; the merges are made here.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {number: token for token, number in (vocabulary | self.special).items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        splitter = Tokenizer.from_file(path)
        self.normalize, self.split = splitter.normalizer.normalize_str, splitter.pre_tokenizer.pre_tokenize_str
        # The splitter gives words with one letter for each byte; ids of that letter within and at the end of a word.
        letters = pre_tokenizers.ByteLevel.alphabet()
        self.inner = np.zeros(max(map(ord, letters)) + 1, dtype=np.int64)
        self.last = self.inner.copy()
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = vocabulary[letter], vocabulary[letter + suffix]
        self.size = len(vocabulary)
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in spec["model"]["merges"]]
        codes = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs])
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        # Pieces of text met lately with their ids, and those met before them.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of each pair with its place in the low bits, so that the least value is the leftmost lowest rank."""
        code = left * self.size + right
        found = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        real = (left >= 0) & (right >= 0) & (self.codes[found] == code)
        return np.where(real, (self.order[found] << PLACE_BITS) | at, NONE)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge the symbols of many words at once; rows are words, padded with -1, of a power of two columns.

        Each word has a segment tree over the ranks of its adjacent pairs. The
        root tells the next merge; it changes three leaves, and only their paths
        to the root are computed again. A word is done when no pair can merge.
        """
        n, width = symbols.shape
        symbols = np.concatenate([symbols, np.full((n, 1), -1)], axis=1)  # the last column stands for no neighbour
        after = np.tile(np.append(np.arange(1, width + 1), width), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1), width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self.ranks(symbols[:, :-1], symbols[:, 1:], np.arange(width))
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        words = np.flatnonzero(tree[:, 1] != NONE)
        while len(words):
            root = tree[words, 1]
            left = root & ((1 << PLACE_BITS) - 1)
            right = after[words, left]
            follower, leader = after[words, right], before[words, left]
            symbols[words, left] = self.merged[root >> PLACE_BITS]
            symbols[words, right] = -1
            after[words, left], before[words, follower] = follower, left
            before[words, width] = after[words, width] = width
            leaves = np.stack([right, left, np.where(leader == width, left, leader)])
            tree[words, width + right] = NONE
            tree[words, width + left] = self.ranks(symbols[words, left], symbols[words, follower], left)
            led = np.flatnonzero(leader != width)
            tree[words[led], width + leader[led]] = self.ranks(symbols[words[led], leader[led]], symbols[words[led], left[led]], leader[led])
            nodes = (leaves + width) // 2
            while nodes[0, 0]:
                tree[words, nodes] = np.minimum(tree[words, 2 * nodes], tree[words, 2 * nodes + 1])
                nodes //= 2
            words = words[tree[words, 1] != NONE]
        return symbols[:, :-1]

    def split_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray]:
        """All words of the pieces in order, and the number of words in each piece.

        The pieces hold no white space. They are joined by blanks and split in one call; the blanks before a word tell its piece.
        """
        text = self.normalize(" ".join(pieces))
        blanks = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 32)
        found = self.split(text)
        owners = np.searchsorted(blanks, [start for _, (start, _) in found])
        return [word for word, _ in found], np.bincount(owners, minlength=len(pieces))

    def learn(self, new: set[str]) -> None:
        """Encode pieces of text without blanks and remember their ids as little-endian integers."""
        plain = [piece for piece in new if piece.isalnum() or len(piece.split()) == 1 and piece == piece.strip()]
        odd = list(new.difference(plain))
        parts, sizes = self.split_pieces(plain)
        more = [[word for word, _ in self.split(self.normalize(piece))] if piece else [] for piece in odd]
        parts, sizes = parts + [word for words in more for word in words], np.append(sizes, [len(words) for words in more]).astype(np.int64)
        pieces = plain + odd
        widths = np.array([max(2, 1 << (len(part) - 1).bit_length()) for part in parts], dtype=np.int64)
        encoded: list[bytes] = [b""] * len(parts)
        for width in np.unique(widths):
            members = np.flatnonzero(widths == width)
            for some in np.array_split(members, -(-len(members) * int(width) // 500_000)):
                text = np.frombuffer("".join([parts[i] for i in some]).encode("utf-32-le"), dtype="<u4")
                lengths = np.array([len(parts[i]) for i in some])
                filled = np.arange(width) < lengths[:, None]
                symbols = np.full(filled.shape, -1)
                symbols[filled] = self.inner[text]
                symbols[np.arange(len(some)), lengths - 1] = self.last[text[np.cumsum(lengths) - 1]]
                merged = self.merge(symbols)
                ids = merged[merged >= 0].astype("<u4").tobytes()
                ends = 4 * np.cumsum((merged >= 0).sum(axis=1))
                for i, start, end in zip(some, [0, *ends[:-1]], ends):
                    encoded[i] = ids[start:end]
        ends = np.cumsum(sizes).tolist()
        for piece, start, end in zip(pieces, [0, *ends], ends):
            self.known[piece] = encoded[start] if end - start == 1 else b"".join(encoded[start:end])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        if len(self.known) > MOST_WORDS:
            self.known, self.older = {}, self.known
        self.known.update({special: np.array([number], dtype="<u4").tobytes() for special, number in self.special.items()})
        split = [self.split_special.split(text) if any(special in text for special in self.special) else [text] for text in texts]
        # Words never span white space, nor a letter and the sign after it, so the text may be cut there.
        parts = pc.replace_substring(pa.array([part for own in split for part in own], type=pa.string()), "\n", " ")
        pieces = pc.split_pattern(pc.replace_substring_regex(parts, r"([A-Za-z])([.,!?;:])", r"\1 \2"), " ")
        coded = pieces.flatten().dictionary_encode()
        distinct, at = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = {piece for piece in distinct if piece not in self.known}
        self.known.update({piece: self.older[piece] for piece in new if piece in self.older})
        self.learn(new - self.older.keys())
        encoded = [self.known[piece] for piece in distinct]
        # Copy the ids of each distinct piece to all places where it stands.
        lengths = np.array([len(own) // 4 for own in encoded], dtype=np.int64)
        starts, counts = np.cumsum(lengths) - lengths, lengths[at]
        ends = np.cumsum(counts)
        places = np.repeat(starts[at] - ends + counts, counts) + np.arange(counts.sum())
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")[places]
        last = pieces.offsets.to_numpy()[np.cumsum([len(own) for own in split], dtype=np.int64)]
        return [own.tobytes() for own in np.split(ids, np.append(0, ends)[last[:-1]])] if texts else []

    def encode_long(self, text: str) -> bytes:
        """The same for one text of any length, which is cut at blanks."""
        found, at = [], 0
        while at < len(text):
            end = text.find(" ", at + MOST_CHARS)
            end = len(text) if end < 0 else end
            found += self.encode([text[at:end]])
            at = end
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """Tokens joined by blanks, as the vocabulary file names no decoder; unknown ids are left out."""
        return " ".join([self.tokens[number] for number in ids.tolist() if number in self.tokens])


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(path)


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text: ``doc_id, ids``.

    ``vocabulary`` is the path of a tokenizer file that all machines can open.
    Special tokens that a text spells out become their ids. Null and empty texts
    have no ids. Rows are encoded alone, so repeated rows get equal ids.
    """
    return encoded(docs, vocabulary, id_col, text_col, {"ids": ("array<int>", lambda encoder, ids: ids.view("<i4"))})


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are of the ids as little-endian unsigned 32-bit integers and of the
    decoded text in UTF-8, in hex. Odd rows are treated as in ``encode_texts``.
    """
    return encoded(docs, vocabulary, id_col, text_col, {
        "n_tokens": ("long", lambda encoder, ids: len(ids)),
        "ids_sha256": ("string", lambda encoder, ids: hashlib.sha256(ids.tobytes()).hexdigest()),
        "decoded_sha256": ("string", lambda encoder, ids: hashlib.sha256(encoder.decode(ids).encode()).hexdigest())})


def encoded(docs: DataFrame, vocabulary: str, id_col: str, text_col: str,
            columns: dict[str, tuple[str, Callable[[Encoder, np.ndarray], object]]]) -> DataFrame:
    """``doc_id`` and columns that are made from each text's ids, a million characters at a time."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            lengths = np.cumsum(pc.utf8_length(batch["text"]).to_numpy()) // MOST_CHARS
            starts = np.flatnonzero(np.append(True, lengths[1:] != lengths[:-1])) if len(lengths) else []
            for start, end in zip(starts, [*starts[1:], len(lengths)]):
                part = batch.slice(start, end - start)
                texts = part["text"].to_pylist()
                found = encoder.encode(texts) if len(texts) > 1 else [encoder.encode_long(texts[0])]
                ids = [np.frombuffer(own, dtype="<u4") for own in found]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *[
                    pa.array([make(encoder, own) for own in ids], type=ARROW[kind]) for kind, make in columns.values()]], ["doc_id", *columns])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, ", ".join([f"doc_id {kind}", *[f"{name} {kind}" for name, (kind, _) in columns.items()]]))

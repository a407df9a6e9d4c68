"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

The leaves of the tree are the pairs of neighbouring symbols and every inner
node holds the smaller of its two children, so the root names the leftmost
pair of the lowest rank.  A merge changes three leaves and their paths.
Short pieces are merged together, one merge of each at a time.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetlens.llm.tables import add_columns

#: The pieces that byte-level vocabularies merge within: contractions, words, numbers, other signs and white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: Longest piece, in bytes, that is merged together with others.
_SHORT = 64
#: Pieces whose ids a task remembers.
_REMEMBERED = 250_000


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it prints, else the next free one from 256 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary read from a tokenizer file: ids, merges and added tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of, vocab = _byte_characters(), spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.added.items():
            self.tokens[i] = token.encode()
        self.first = np.array([vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.none = len(merges)  # the rank of what can't be merged

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    @cached_property
    def _split(self) -> regex.Pattern | None:
        return regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], self.none)

    def _merge_short(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Ids of pieces of at most ``size`` bytes, a power of two; position -1 is the free last column."""
        n, rows = len(pieces), np.arange(len(pieces))
        symbols = np.full((n, size + 1), -1, np.int64)
        raw = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(n, size)
        inside = np.arange(size) < np.array([len(p) for p in pieces])[:, None]
        symbols[:, :size][inside] = self.first[raw[inside]]
        after, before = np.tile(np.arange(1, size + 2), (n, 1)), np.tile(np.arange(-1, size), (n, 1))
        none, place = self.none * size, np.arange(size)
        tree = np.full((n, 2 * size), none, np.int64)
        ranks = self._pair_ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, size:] = np.where(ranks < self.none, ranks * size + place, none)
        level = size // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] < none]):
            rank, at = np.divmod(tree[rows, 1], size)
            gone = after[rows, at]
            right, left = after[rows, gone], before[rows, at]
            symbols[rows, at], symbols[rows, gone] = self.merged[rank], -1
            right = np.minimum(right, size)
            after[rows, at], before[rows, right] = right, at
            ranks = self._pair_ranks(symbols[rows, at], symbols[rows, right])
            earlier = np.where(left >= 0, self._pair_ranks(symbols[rows, left], symbols[rows, at]), self.none)
            left = np.maximum(left, 0)
            earlier = np.where(before[rows, at] >= 0, np.where(earlier < self.none, earlier * size + left, none), tree[rows, size])
            for leaf, value in ((gone, none), (left, earlier), (at, np.where(ranks < self.none, ranks * size + at, none))):
                node = leaf + size
                tree[rows, node] = value
                while (node := node >> 1)[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        alive = symbols[:, :size] >= 0
        ids, ends = symbols[:, :size][alive].astype("<u4").tobytes(), (4 * np.cumsum(alive.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_long(self, piece: bytes) -> bytes:
        """Ids of one piece of any length."""
        n, rank_of, none = len(piece), self._rank_of, self.none
        size = 1 << max(1, (n - 1).bit_length())
        symbols = self.first[np.frombuffer(piece, np.uint8)].tolist()
        worst = none * size
        tree = [worst] * (2 * size)

        def leaf(i: int, j: int) -> int:
            rank = rank_of.get(symbols[i] << 32 | symbols[j], none) if 0 <= i and j < n else none
            return rank * size + i if rank < none else worst

        tree[size:size + n] = [leaf(i, i + 1) for i in range(n)]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 2)), list(range(-1, n + 1))
        while tree[1] < worst:
            rank, at = divmod(tree[1], size)
            gone = after[at]
            right, left = after[gone], before[at]
            symbols[at], symbols[gone] = int(self.merged[rank]), -1
            after[at] = right
            before[right] = at
            changes = [(gone, worst), (at, leaf(at, right))]
            if left >= 0:
                changes.append((left, leaf(left, at)))
            for i, value in changes:
                node = i + size
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        by_size: dict[int, list[str]] = {}
        for piece in pieces.difference(self._known):
            n = len(piece.encode())
            by_size.setdefault(0 if n > _SHORT else 1 << max(1, (n - 1).bit_length()), []).append(piece)
        for size, group in by_size.items():
            raw = [p.encode() for p in group]
            self._known.update(zip(group, self._merge_short(raw, size) if size else map(self._merge_long, raw)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        find, added = regex.compile(PIECES).findall, self.added
        split = [self._split.split(t) if self._split and any(a in t for a in added) else [t] for t in texts]
        pieces = [[p for k, part in enumerate(parts) for p in ([part] if k % 2 else find(part))] for parts in split]
        needed = set().union(*pieces)
        fixed = {a: np.array([i], "<u4").tobytes() for a, i in added.items()}
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        self._learn(needed - fixed.keys())
        self._known.update(fixed)
        return [b"".join(map(self._known.__getitem__, p)) for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def with_token_ids(docs: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """Add token_ids, the ids of each whole text as little-endian unsigned 32-bit integers.

    With ``decode``, also add decoded, the text of these ids.  A null text
    counts as empty and has no ids.  Added tokens of the vocabulary that occur
    in a text become their own ids.  Columns of these names are replaced.  The
    file is read once, by the driver.
    """
    sent = docs.sparkSession.sparkContext.broadcast(BytePairs(tokenizer_file))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        pairs = sent.value
        ids = pairs.encode([t or "" for t in batch.column("text").to_pylist()])
        out = [pa.array(ids, pa.binary())]
        return out + [pa.array(map(pairs.decode, ids), pa.string())] if decode else out

    return add_columns(docs.withColumn("text", F.col("text").cast("string")), "token_ids binary" + ", decoded string" * decode, compute)

"""Byte-level BPE encoding and decoding with a given table of ranks.

Pieces of text are encoded together: pieces of similar length are the rows of
a padded matrix, and in every round each row merges its leftmost pair of least
rank. Token ids are the ranks, as in the public ``.tiktoken`` rank files.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, ranges, texts

# The split pattern that belongs to the public rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
NONE = np.int32(2**31 - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class BytePairs:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        pairs = {(ranks[t[:i]], ranks[t[i:]]): rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self._hash(pairs)

    def _hash(self, pairs: dict[tuple[int, int], int]) -> None:
        """An open-addressed table of the pairs' ranks, a quarter full at most."""
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, NONE, np.int32)
        keys = np.array([a * self.size + b for a, b in pairs], np.int64)
        for key, slot, rank in zip(keys.tolist(), self._slots(keys).tolist(), pairs.values()):
            while self.keys[slot] != -1:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.values[slot] = key, rank

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * MIX) >> self.shift).astype(np.int64)

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, ``NONE`` where they do not merge
        (a negative right token is padding)."""
        keys = left.astype(np.int64) * self.size + right
        slots = self._slots(keys)
        held = self.keys[slots]
        out = np.where(held == keys, self.values[slots], NONE)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            held, wanted = self.keys[slots[open_]], keys[open_]
            out[open_] = np.where(held == wanted, self.values[slots[open_]], NONE)
            open_ = open_[(held != wanted) & (held != -1)]
        out[right < 0] = NONE
        return out

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and the number of each piece's ids."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts = np.zeros(len(pieces), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []  # rows, and their padded ids
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(rows):
                done += self._encode_rows(rows, pieces, sizes, width)
        done += [(np.array([i]), self._encode_long(pieces[i])[None]) for i in np.flatnonzero(sizes > low)]
        for rows, ids in done:
            counts[rows] = (ids >= 0).sum(axis=1)
        starts = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int32)
        for rows, ids in done:
            out[ranges(starts[rows], counts[rows])] = ids[ids >= 0]
        return out, counts

    def _encode_rows(self, rows, pieces, sizes, width):
        """Merge pieces of up to ``width`` bytes, all rows at once. A row leaves
        when none of its pairs merges; the others lose one column a round."""
        flat = np.frombuffer(b"".join([pieces[i] for i in rows]), np.uint8)
        ids = np.full((len(rows), width), -1, np.int32)
        ids[np.arange(width) < sizes[rows][:, None]] = self.bytes[flat]
        ranks = self.rank_pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width - 1)
        done = []
        while len(rows):
            if not ranks.shape[1]:
                done.append((rows, ids))
                break
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == NONE
            if ended.any():
                done.append((rows[ended], ids[ended]))
                rows, ids, ranks, at, best = (x[~ended] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            ids = without(ids, at + 1)
            ranks = without(ranks, at)
            for pair in (at - 1, at):  # the pairs beside the new token
                here = np.flatnonzero((pair >= 0) & (pair < ranks.shape[1]))
                ranks[here, pair[here]] = self.rank_pairs(ids[here, pair[here]], ids[here, pair[here] + 1])
        return done

    def _encode_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with a heap of its pairs."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        first = self.rank_pairs(ids[:-1], ids[1:])
        heap = [(int(r), int(i)) for i, r in enumerate(first) if r != NONE]
        heapq.heapify(heap)
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        text = [self.tokens[i] for i in ids]
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or self.ranks.get(text[i] + text[j]) != rank:
                continue  # one of the two was merged meanwhile
            ids[i], text[i], ids[j] = rank, text[i] + text[j], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (new := self.ranks.get(text[a] + text[b])) is not None:
                    heapq.heappush(heap, (new, a))
        return np.array([i for i in ids if i >= 0], np.int32)

    def encode(self, strings: list[str]) -> list[np.ndarray]:
        """The ids of each text. Equal pieces of the texts are encoded once."""
        index: dict[str, int] = {}
        seen = [[index.setdefault(p, len(index)) for p in self.pattern.findall(s)] for s in strings]
        ids, counts = self.encode_pieces([p.encode("utf-8", "replace") for p in index])
        starts = np.cumsum(counts) - counts
        return [ids[ranges(starts[s], counts[s])] if s else ids[:0] for s in seen]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.tokens[i] for i in ids.tolist()])


def without(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The matrix with one entry fewer in every row."""
    kept = np.ones(matrix.shape, bool)
    kept[np.arange(len(matrix)), column] = False
    return matrix[kept].reshape(len(matrix), matrix.shape[1] - 1)


def encode_texts(df: DataFrame, pairs: BytePairs, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """``df`` with the tokens of ``text``: column ``ids`` holds them as
    little-endian unsigned 32-bit integers, the form in which training shards
    are stored, and ``n_tokens`` their number. No special tokens are made; a
    null text is an empty one and has no tokens."""
    encoder = df.sparkSession.sparkContext.broadcast(pairs)  # a vocabulary of fixed size

    def run(batch: pa.RecordBatch) -> list:
        found = encoder.value.encode(texts(batch.column(text)))
        return [[x.astype("<u4").tobytes() for x in found], [len(x) for x in found]]

    return add_columns(df, f"`{ids}` binary, n_tokens long", run)


def decode_tokens(df: DataFrame, pairs: BytePairs, ids: str = "token_ids",
                  decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the tokens in column ``ids`` stand for; null
    stands for no tokens. An id outside the vocabulary is an error."""
    encoder = df.sparkSession.sparkContext.broadcast(pairs)  # a vocabulary of fixed size

    def run(batch: pa.RecordBatch) -> list:
        return [[encoder.value.decode(np.frombuffer(x or b"", "<u4")) for x in batch.column(ids).to_pylist()]]

    return add_columns(df, f"`{decoded}` binary", run)


def token_digests(df: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per document the number of tokens and the SHA-256 of its ids and of the
    bytes they decode to: equal digests mean equal tokens and a whole round trip."""
    pairs = BytePairs(ranks)
    tokens = encode_texts(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), pairs)
    return decode_tokens(tokens.drop("text"), pairs).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

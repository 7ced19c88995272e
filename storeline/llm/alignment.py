"""Alignment of two tokenizers over a corpus: which tokens of one end together
with which of the other, and how often.

A text's two token sequences are cut where tokens of both end at the same byte;
the two tokens that end there are linked. A first pass counts all linked pairs.
Their distinct pairs get a minimal perfect hash function, so counts are dense
vectors without keys, which are summed in a tree. A second pass aligns the
documents again and looks their links up; a stored key tells whether a place
really belongs to the pair.

Both tokenizers meet every distinct word once (see :mod:`storeline.llm.words`),
and so does the alignment: no group of tokens reaches over a word's end.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, slices, texts
from storeline.llm.words import ByteLevelWords, Ragged, WordTable, cut_words, ragged, sums
from storeline.session import scratch_path

TEXT_BYTES = 8 << 20
SHARDS = 64  # of the pairs
FAN = 64  # vectors that are summed in one place
FLUSH_PAIRS = 2_000_000
TABLE_BYTES = 128 << 20  # of looked-up pairs that are sent to all workers at once
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


@dataclass(frozen=True)
class Tokenizers:
    """The contents of a byte-level BPE file of the ``tokenizers`` library and
    of a SentencePiece model that adds a space before a text."""

    bytewise: str
    pieces: bytes


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return Tokenizers(a.read(), b.read())


class Aligner:
    """Both tokenizations of words and the groups of tokens between common ends."""

    def __init__(self, tokenizers: Tokenizers):
        from sentencepiece import SentencePieceProcessor

        self.bytewise = ByteLevelWords(tokenizers.bytewise)
        self.pieces = SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.n_pieces = self.pieces.get_piece_size()
        self.texts = [self._bytes(i) for i in range(self.n_pieces)]
        self.sizes = np.array([len(t) for t in self.texts])
        self.table = WordTable(self.align)

    def _bytes(self, i: int) -> bytes:
        if self.pieces.is_byte(i):
            return bytes([int(self.pieces.id_to_piece(i)[1:-1], 16)])
        return self.pieces.id_to_piece(i).replace("▁", " ").encode()

    def align(self, words: list[str]) -> dict:
        """For each word its numbers of tokens, its links as keys ``a * n + b``,
        its groups as text, and whether the pieces spell it."""
        a = self.bytewise.encode(words)
        b = ragged(self.pieces.encode([w[1:] for w in words], num_threads=1), np.int64)
        raw = [w.encode() for w in words]
        whole = np.array([b"".join([self.texts[i] for i in b.flat[s:s + n]]) == r
                          for s, n, r in zip(b.starts.tolist(), b.counts.tolist(), raw)], bool)
        a, b = (Ragged(x.take(np.flatnonzero(whole)), np.where(whole, x.counts, 0)) for x in (a, b))
        # Words that the pieces do not spell have no tokens and take no room here.
        ends = [np.cumsum(size[x.flat]) for x, size in ((a, self.bytewise.bytes), (b, self.sizes))]
        _, at_a, at_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        keys = a.flat[at_a].astype(np.int64) * self.n_pieces + b.flat[at_b]
        owner = np.repeat(np.arange(len(words)), a.counts)[at_a]
        links = Ragged(keys, np.bincount(owner, minlength=len(words)))
        return {"a": a.counts, "b": b.counts, "links": links, "whole": whole, "groups": self._groups(a, b, at_a, at_b, links)}

    def _groups(self, a: Ragged, b: Ragged, at_a: np.ndarray, at_b: np.ndarray, links: Ragged) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for each word."""
        text_a, text_b = [str(i) for i in a.flat.tolist()], [str(i) for i in b.flat.tolist()]
        groups, i, j = [], 0, 0
        for x, y in zip((at_a + 1).tolist(), (at_b + 1).tolist()):
            groups.append(",".join(text_a[i:x]) + "|" + ",".join(text_b[j:y]))
            i, j = x, y
        return [";".join(groups[s:s + n]).encode() for s, n in zip(links.starts.tolist(), links.counts.tolist())]

    def documents(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of :attr:`table` for the words of all texts, and each text's
        number of them: none if it is empty or not spelt by the pieces."""
        words, codes, counts = cut_words(strings, " ")
        rows = self.table.rows(words)[codes]
        broken = sums(~self.table.data["whole"][rows], counts) > 0
        broken |= np.array([not s for s in strings], bool)
        return rows[~np.repeat(broken, counts)], np.where(broken, 0, counts)


@lru_cache(1)
def aligner(tokenizers: Tokenizers) -> Aligner:
    """The aligner of a worker, kept from task to task with its words."""
    return Aligner(tokenizers)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of integer keys."""
    x = (keys.astype(np.uint64) + np.uint64(seed + 1)) * MIX[0]
    x = (x ^ (x >> np.uint64(29))) * MIX[1]
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """A minimal perfect hash function: it sends ``n`` known keys to the places
    0 to n - 1, each to its own, with about four bits a key.

    On each level the keys left are hashed to twice as many bits; a bit that one
    key alone hits is set and settles that key. Its place is the number of set
    bits before. Other keys get any place or -1, so the caller keeps the keys.
    """

    def __init__(self, keys: np.ndarray):
        levels, self.starts, seed = [], [0], 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            slots = (mixed(keys, seed) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            self.starts.append(self.starts[-1] + size)
            keys, seed = keys[~alone[slots]], seed + 1
        self.words = np.concatenate(levels) if levels else np.zeros(0, "<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for seed, (start, end) in enumerate(zip(self.starts, self.starts[1:])):
            at = start + (mixed(keys[left], seed) % np.uint64(end - start)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = word >> bit & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + below)[hit]
            left = left[~hit]
        return out


@dataclass
class PairCounts:
    """Counts of pairs at the places their hash function gives."""

    hash: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key, 0 for one that was never counted."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = self.hash(keys)
        return np.where((at >= 0) & (self.keys[at] == keys), self.counts[at], 0)


def batch(fields: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in fields.values()], names=list(fields))


def count_pairs(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Linked pairs of all texts: for each task and shard the distinct keys,
    sorted, and their counts. Written once, since two steps read them."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizers)  # two vocabularies, of fixed size

    def run(batches):
        from pyspark import TaskContext

        held, size = [], 0

        def flush():
            keys, counts = add_up(*(np.concatenate(x) for x in zip(*held)))
            shard = (mixed(keys, -1) % np.uint64(SHARDS)).astype(np.int64)
            for s in np.unique(shard):
                yield batch({"shard": ([s], pa.int64()), "part": ([TaskContext.get().partitionId()], pa.int64()),
                             "keys": ([keys[shard == s].astype("<i8").tobytes()], pa.binary()),
                             "counts": ([counts[shard == s].astype("<i8").tobytes()], pa.binary())})

        for rows in slices(batches, TEXT_BYTES):
            one = aligner(sent.value)
            words, _ = one.documents(texts(rows.column(0)))
            own, times = np.unique(words, return_counts=True)
            links = one.table.data["links"]
            held.append(add_up(links.take(own), np.repeat(times, links.counts[own])))
            size += len(held[-1][0])
            if size > FLUSH_PAIRS:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    path = scratch_path(spark, "token-pairs")
    docs.mapInArrow(run, "shard long, part long, keys binary, counts binary").write.parquet(path)
    return spark.read.parquet(path)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    own, place = np.unique(keys, return_inverse=True)
    out = np.zeros(len(own), np.int64)
    np.add.at(out, place, counts)
    return own, out


def tree_levels(parts: int) -> int:
    """Rounds of merging ``FAN`` rows into one until one is left."""
    levels = 1
    while parts > FAN ** levels:
        levels += 1
    return levels


def merge_keys(pairs: DataFrame, levels: int) -> DataFrame:
    """All distinct keys of each shard, merged in a tree."""

    def merge(rows):
        for (shard, part), group in groups(rows):
            keys = np.zeros(0, np.int64)
            for _, _, held in group:
                keys = np.union1d(keys, np.frombuffer(held, "<i8"))
            yield batch({"shard": ([shard], pa.int64()), "part": ([part], pa.int64()), "keys": ([keys.tobytes()], pa.binary())})

    out = pairs.select("shard", "part", "keys")
    for _ in range(levels):
        out = gathered(out).mapInArrow(merge, out.schema)
    return out


def sum_vectors(pairs: DataFrame, keys: DataFrame, levels: int) -> DataFrame:
    """The counts of each shard's keys as a dense vector in the order of their
    hash function, summed in a tree."""

    def first(rows):
        """Counts of up to ``FAN`` tasks; the shard's keys come first in a group."""
        for (shard, part), group in groups(rows):
            places = total = None
            for _, _, held, counts in group:
                found = np.frombuffer(held, "<i8")
                if total is None:
                    places, total = PerfectHash(found), np.zeros(len(found), np.int64)
                else:
                    total[places(found)] += np.frombuffer(counts, "<i8")
            yield vector(shard, part, total)

    def add(rows):
        for (shard, part), group in groups(rows):
            total = None
            for _, _, held in group:
                one = np.frombuffer(held, "<i8")
                total = one.copy() if total is None else total + one
            yield vector(shard, part, total)

    def vector(shard, part, total):
        return batch({"shard": ([shard], pa.int64()), "part": ([part], pa.int64()), "vector": ([total.tobytes()], pa.binary())})

    fields = "shard long, part long, vector binary"
    places = pairs.select("shard", F.expr(f"part div {FAN}").alias("group")).distinct()
    heads = keys.select("shard", "keys").join(places, "shard").select(
        "shard", (F.col("group") * FAN).alias("part"), "keys", F.lit(None).cast("binary").alias("counts"))
    out = gathered(heads.unionByName(pairs), F.col("counts").isNotNull()).mapInArrow(first, fields)
    for _ in range(levels - 1):
        out = gathered(out).mapInArrow(add, fields)
    return out


def gathered(rows: DataFrame, *order) -> DataFrame:
    """The rows of every ``FAN`` neighbouring parts of a shard, together."""
    dealt = rows.withColumn("part", F.expr(f"part div {FAN}"))
    return dealt.repartition("shard", "part").sortWithinPartitions("shard", "part", *order)


def groups(batches):
    """Runs of rows that share their first two values, one row in memory at a time."""
    from itertools import groupby

    rows = (row for b in batches for i in range(b.num_rows) for row in zip(*(c.to_pylist() for c in b.slice(i, 1).columns)))
    return groupby(rows, key=lambda row: row[:2])


def pair_table(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Every shard's distinct pairs and, in the order of their hash function, counts."""
    spark = docs.sparkSession
    pairs = count_pairs(docs, tokenizers)
    parts = pairs.agg(F.max("part")).first()[0] or 0
    levels = tree_levels(parts + 1)
    path = scratch_path(spark, "token-pair-keys")
    merge_keys(pairs, levels).select("shard", "keys").write.parquet(path)
    keys = spark.read.parquet(path)
    counts = sum_vectors(pairs, keys, levels).select("shard", "vector")
    path = scratch_path(spark, "token-pair-counts")
    keys.join(counts, "shard").write.parquet(path)
    return spark.read.parquet(path)


def load(rows) -> list[PairCounts]:
    """Shards of the pair table with their keys at their places."""
    out = []
    for row in rows:
        keys = np.frombuffer(row["keys"], "<i8")
        places = PerfectHash(keys)
        held = np.zeros_like(keys)
        held[places(keys)] = keys
        out.append(PairCounts(places, held, np.frombuffer(row["vector"], "<i8")))
    return out


def best_counts(table: DataFrame, n_pieces: int) -> np.ndarray:
    """The highest count that each piece has with any token: one number a piece."""

    def run(batches):
        for b in batches:
            for keys, counts in zip(*(c.to_pylist() for c in b.columns)):
                (one,) = load([{"keys": keys, "vector": counts}])
                best = np.zeros(n_pieces, np.int64)
                np.maximum.at(best, one.keys % n_pieces, one.counts)
                piece = np.flatnonzero(best)
                yield batch({"piece": (piece, pa.int64()), "best": (best[piece], pa.int64())})

    out = np.zeros(n_pieces, np.int64)
    for piece, best in table.select("keys", "vector").mapInArrow(run, "piece long, best long").groupBy("piece").agg(F.max("best")).collect():
        out[piece] = best
    return out


def align_corpus(docs: DataFrame, tokenizers: Tokenizers, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: its numbers of tokens by both tokenizers
    (``n_a``, ``n_b``), of groups between common ends and of links, how many
    links are the most frequent of their piece in the whole corpus (``n_best``,
    ties included), the sum of the links' corpus-wide counts (``count_sum``) and
    the groups' digest (``groups_sha256``).

    Texts that are null or empty, or that the pieces do not spell byte for byte,
    have no tokens: zeros and an empty digest. The pairs' table goes to the
    workers if it fits ``TABLE_BYTES``; a larger one goes there in parts, each
    with its own pass over the documents, whose results are added up.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    table = pair_table(own.select("text"), tokenizers)
    n_pieces = aligner(tokenizers).n_pieces
    best = spark.sparkContext.broadcast(best_counts(table, n_pieces))  # one number a piece
    sent = spark.sparkContext.broadcast(tokenizers)
    sizes = sorted(table.select("shard", F.length("keys")).collect())  # one row a shard
    pieces, room = [[]], TABLE_BYTES
    for shard, size in sizes:
        if pieces[-1] and 2 * size > room:
            pieces.append([])
            room = TABLE_BYTES
        pieces[-1].append(shard)
        room -= 2 * size
    found = [look_up_links(own, sent, best, table.where(F.col("shard").isin(shards)).collect(), n_pieces) for shards in pieces]
    if len(found) == 1:
        return found[0].drop("text")
    # Rows that repeat an id and its text have equal results: add up over the
    # passes, and give each copy its row again.
    every = reduce(DataFrame.unionByName, [f.withColumn("text", F.xxhash64("text")) for f in found])
    columns, passes = found[0].columns[2:], len(found)
    added = {c: F.expr(f"sum({c}) * {passes} div count(*)") if c in ("n_best", "count_sum") else F.first(c) for c in columns}
    summed = every.groupBy("doc_id", "text").agg(
        F.count("*").alias("_rows"), *[e.alias(c) for c, e in added.items()])
    return summed.withColumn("_row", F.explode(F.sequence(F.lit(1), F.expr(f"_rows div {passes}")))).select("doc_id", *columns)


def look_up_links(docs: DataFrame, tokenizers, best, rows: list, n_pieces: int) -> DataFrame:
    """Align the documents again and look their links up in some shards."""
    shards = {row["shard"]: one for row, one in zip(rows, load(rows))}
    sent = docs.sparkSession.sparkContext.broadcast(shards)  # at most TABLE_BYTES, or one shard

    def counts(keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        shard = (mixed(keys, -1) % np.uint64(SHARDS)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(SHARDS + 1))
        for s, held in sent.value.items():
            here = order[cuts[s]:cuts[s + 1]]
            out[here] = held.look_up(keys[here])
        return out

    def run(rows: pa.RecordBatch) -> list:
        one = aligner(tokenizers.value)
        words, n_words = one.documents(texts(rows.column("text")))
        data = one.table.data
        own, place = np.unique(words, return_inverse=True)
        links = data["links"]
        keys, n_links = links.take(own), links.counts[own]
        found = counts(keys)
        top = (found > 0) & (found == best.value[keys % n_pieces])
        of_word = [data["a"][own], data["b"][own], n_links, n_links, sums(top, n_links), sums(found, n_links)]
        digests, at = [], 0
        names = data["groups"]
        for n in n_words.tolist():
            digests.append(hashlib.sha256(b";".join([names[i] for i in words[at:at + n].tolist()])).hexdigest() if n else "")
            at += n
        return [sums(x[place], n_words) for x in of_word] + [digests]

    return add_columns(docs, "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string", run)

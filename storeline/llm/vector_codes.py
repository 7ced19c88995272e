"""Compression of vectors to short codes by exact integer product quantisation.

Vectors become integers and are cut into parts; every part position has a
codebook whose entries are refined by rounds of nearest-entry assignment. Parts
that lie near each other mostly choose among the same few entries, so a worker
sorts the parts of its vectors along a Hilbert curve and packs neighbours into
blocks with their bounds and sums. A round first compares whole blocks with the
entries: one that is too far from a block's box for all of its parts drops out.
Only the entries left are compared with single parts, and a block with one entry
left passes on its stored sums without looking at its parts at all.

Blocks are built once and written to the checkpoint folder. A round returns
sums for each entry only, and nothing is shuffled but these.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeline.session import scratch_path

SCALE = 256
LARGEST = 1 << 28  # of the integers: squares of differences and their sums stay within 64 bits
BLOCK = 32  # vectors
CHUNK = 1 << 15  # vectors that are sorted together
CURVE_BITS = 8


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """The place of each row of small non-negative integers on a Hilbert curve
    through their cube; of long rows only as many columns count as fit a key."""
    x = points[:, :62 // bits].T.astype(np.int64).copy()
    n = len(x)
    for step in range(bits - 1, 0, -1):
        high, low = 1 << step, (1 << step) - 1
        for i in range(n):
            turned = (x[i] & high) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for step in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> step & 1, (1 << step) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def curve_order(part: np.ndarray) -> np.ndarray:
    """The rows of one part position in the order of the curve."""
    low, high = part.min(axis=0), part.max(axis=0)
    cells = (part - low) * ((1 << CURVE_BITS) - 1) // np.maximum(high - low, 1)
    return np.argsort(hilbert_keys(cells), kind="stable")


class Blocks:
    """The parts of one position of a chunk of vectors, packed along the curve."""

    def __init__(self, sorted_part: np.ndarray):
        self.flat = sorted_part.astype(np.int64)
        self.starts = np.arange(0, len(self.flat), BLOCK)
        self.low = np.minimum.reduceat(self.flat, self.starts)
        self.high = np.maximum.reduceat(self.flat, self.starts)
        self.sums = np.add.reduceat(self.flat, self.starts)
        self.counts = np.diff(np.append(self.starts, len(self.flat)))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block, which entries can be nearest to any part in its box:
        none whose least distance exceeds the greatest of another entry."""
        least = np.zeros((len(self.low), len(entries)), np.int64)
        most = np.zeros_like(least)
        for d in range(entries.shape[1]):
            below, above = self.low[:, d, None] - entries[:, d], entries[:, d] - self.high[:, d, None]
            least += np.maximum(np.maximum(below, above), 0) ** 2
            most += np.maximum(np.abs(below), np.abs(above)) ** 2
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, entries: np.ndarray, blocks: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the given blocks, their nearest entries (the first of equals)
        and squared distances. Blocks with lists of equal length go together."""
        rows, codes, errors = [], [], []
        lengths = listed[blocks].sum(axis=1)
        for length in np.unique(lengths):
            here = blocks[lengths == length]
            choices = np.nonzero(listed[here])[1].reshape(len(here), length)
            at = self.starts[here][:, None] + np.arange(BLOCK)
            real = np.arange(BLOCK) < self.counts[here][:, None]
            parts = self.flat[np.minimum(at, len(self.flat) - 1)]
            distance = np.zeros((len(here), BLOCK, length), np.int64)
            for d in range(entries.shape[1]):
                distance += (parts[:, :, None, d] - entries[choices, d][:, None, :]) ** 2
            best = distance.argmin(axis=2)
            rows.append(at[real])
            codes.append(np.take_along_axis(choices, best, axis=1)[real])
            errors.append(np.take_along_axis(distance, best[:, :, None], axis=2)[:, :, 0][real])
        if not rows:
            return (np.zeros(0, np.int64),) * 3
        return np.concatenate(rows), np.concatenate(codes), np.concatenate(errors)

    def entry_sums(self, entries: np.ndarray) -> np.ndarray:
        """For each entry the sums of its parts, then their number."""
        out = np.zeros((len(entries), entries.shape[1] + 1), np.int64)
        listed = self.shortlists(entries)
        alone = listed.sum(axis=1) == 1
        whole = listed[alone].argmax(axis=1)
        np.add.at(out, whole, np.column_stack([self.sums[alone], self.counts[alone]]))
        rows, codes, _ = self.nearest(entries, np.flatnonzero(~alone), listed)
        np.add.at(out, codes, np.column_stack([self.flat[rows], np.ones(len(rows), np.int64)]))
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every part and its squared distance, in the
        blocks' order."""
        rows, codes, errors = self.nearest(entries, np.arange(len(self.starts)), self.shortlists(entries))
        order = np.argsort(rows)
        return codes[order], errors[order]


def whole_numbers(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` with the integers ``_whole``, without rows whose vector is
    null or holds a null or a number that is not finite."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long"))
    return vectors.where(F.coalesce(finite, F.lit(False))).withColumn("_whole", scaled)


def first_codebooks(whole: DataFrame, vec_id: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids: part, entry, component."""
    first = whole.where(F.col(vec_id).isNotNull()).orderBy(vec_id, "_whole").limit(entries).select("_whole").collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    width = len(first[0][0])
    if width % parts or not width:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    if any(len(r[0]) != width for r in first):
        raise ValueError("vectors differ in length")
    return np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)


def pack_blocks(whole: DataFrame, parts: int, width: int) -> DataFrame:
    """Chunks of vectors: lists of the other columns' values, and for each part
    position the parts in the curve's order with the rows they come from.
    Written once, read by every round."""
    spark = whole.sparkSession
    carried = [f for f in whole.schema if f.name != "_whole"]

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= CHUNK:
                yield pack(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield pack(pa.Table.from_batches(held))

    def pack(table: pa.Table) -> pa.RecordBatch:
        lists = table["_whole"].combine_chunks()
        if len(lists.flatten()) != len(lists) * width or set(np.diff(lists.offsets.to_numpy())) != {width}:
            raise ValueError("vectors differ in length")
        flat = lists.flatten().to_numpy().reshape(len(lists), parts, -1)
        if np.abs(flat).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} have no exact code")
        orders = [curve_order(flat[:, p]) for p in range(parts)]
        packed = b"".join(flat[order, p].astype("<i4").tobytes() for p, order in enumerate(orders))
        rows = b"".join(order.astype("<i4").tobytes() for order in orders)
        return pa.RecordBatch.from_arrays(
            [one_list(table[f.name]) for f in carried] + [pa.array([packed], pa.binary()), pa.array([rows], pa.binary())],
            names=[f.name for f in carried] + ["_parts", "_rows"])

    def one_list(column: pa.ChunkedArray) -> pa.Array:
        values = column.combine_chunks()
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    fields = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in carried]
    fields += [T.StructField("_parts", T.BinaryType()), T.StructField("_rows", T.BinaryType())]
    path = scratch_path(spark, "vector-blocks")
    whole.mapInArrow(run, T.StructType(fields)).write.parquet(path)
    return spark.read.parquet(path)


def chunk_blocks(packed: bytes, parts: int, width: int) -> list[Blocks]:
    """The blocks of each part position of a chunk."""
    flat = np.frombuffer(packed, "<i4").reshape(parts, -1, width)
    return [Blocks(flat[p]) for p in range(parts)]


def refine(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the floored mean of its parts."""
    parts = len(books)
    sent = blocks.sparkSession.sparkContext.broadcast(books)  # parts x entries, of fixed size

    def run(batches):
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                for p, one in enumerate(chunk_blocks(packed, parts, books.shape[2])):
                    total[p] += one.entry_sums(sent.value[p])
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

    rows = blocks.select("_parts").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    if rows:
        total.ravel()[[r[0] for r in rows]] = [r[1] for r in rows]
    counts = total[:, :, -1:]
    return np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)


def encode(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """The vectors' other columns, their ``code`` (two hex digits a part) and
    squared ``error``."""
    parts = len(books)
    sent = blocks.sparkSession.sparkContext.broadcast(books)  # parts x entries, of fixed size
    carried = [f for f in blocks.schema if f.name not in ("_parts", "_rows")]

    def run(batches):
        for batch in batches:
            for *columns, packed, places in zip(*batch.columns):
                rows = np.frombuffer(places.as_py(), "<i4").reshape(parts, -1)
                codes, errors = np.zeros(rows.shape[::-1], np.uint8), np.zeros(rows.shape[1], np.int64)
                for p, one in enumerate(chunk_blocks(packed.as_py(), parts, books.shape[2])):
                    code, error = one.codes(sent.value[p])
                    codes[rows[p], p] = code
                    errors[rows[p]] += error
                digits = codes.tobytes().hex()
                made = [pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()), pa.array(errors)]
                yield pa.RecordBatch.from_arrays([c.values for c in columns] + made,
                                                 names=[f.name for f in carried] + ["code", "error"])

    fields = [T.StructField(f.name, f.dataType.elementType) for f in carried]
    return blocks.mapInArrow(run, T.StructType(fields + [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, part by part."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = 16,
                     entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that
    they point into. The vectors' other columns stay, but for those named
    ``code`` or ``error``, which are replaced.

    Each component becomes ``floor(256 * x)``. The codebooks start as the parts
    of the vectors with the smallest ids and are refined ``rounds`` times; all
    arithmetic is exact. Vectors that are null or hold a null or a number that
    is not finite have no code and no row. With fewer vectors than ``entries``
    the codebooks are smaller. Vectors that differ in length, do not fall into
    equal parts or hold components beyond a million are an error. Rows that
    repeat an id each keep their row.
    """
    if entries > 256:
        raise ValueError("a part's code has one byte: at most 256 entries")
    whole = whole_numbers(vectors.drop("code", "error"), vector).drop(vector)
    books = first_codebooks(whole, vec_id, parts, entries)
    blocks = pack_blocks(whole, parts, parts * books.shape[2])
    for _ in range(rounds if books.shape[1] else 0):
        books = refine(blocks, books)
    return encode(blocks, books), books


def code_errors(vectors: DataFrame, group: str, **options) -> DataFrame:
    """Codes of all vectors with the errors summed over equal values of the
    column ``group`` (nulls together) in ``group_error``, and the codebooks'
    digest in ``codebooks_sha256``."""
    spark = vectors.sparkSession
    coded, books = compress_vectors(vectors, **options)
    path = scratch_path(spark, "vector-codes")
    coded.write.parquet(path)
    coded = spark.read.schema(coded.schema).parquet(path)
    sums = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("group_error"))
    return (coded.join(sums, coded[group].eqNullSafe(sums["_group"])).drop("_group")
            .withColumn("codebooks_sha256", F.lit(books_digest(books))))

"""Removal of lines that many documents share.

Two Bloom filters tell which lines may occur more than once: the first takes
every line, the second those that the first already held. Only lines that the
second filter holds are shuffled; there their documents are counted exactly
and the document that keeps the line is chosen. A filter may name a line by
mistake, which costs a shuffled row, never a wrong result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, join_spread, raw_texts, slices
from storeline.session import checkpoint_root

SPACE = b" \t\n\x0b\x0c\r"
SEGMENT_BITS = 1 << 20
MOST_FILTER_BITS = 1 << 30  # 128 MB: what is sent to every executor at most
FLUSH_LINES = 1 << 21


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: no ASCII white space around, A-Z in lower case."""
    return line.strip(SPACE).lower()


def has_length(key: bytes, least: int) -> bool:
    """Whether the UTF-8 text has at least ``least`` code points."""
    return len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)


def drop_shared_lines(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``df`` without the lines that at least ``min_docs`` documents hold.

    Lines end at a newline. Those whose key (see :func:`line_key`) has at least
    ``min_chars`` code points and is found in ``min_docs`` documents stay only
    in the document with the largest id. Columns ``n_lines`` and ``n_dropped``
    are added; ``text`` holds the lines that stay. A null or empty text is one
    empty line and becomes the empty text. A line repeated within a document
    counts once and shares one fate; rows with the same id are one document;
    rows without an id count as no document but lose shared lines.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    rest = [c for c in df.columns if c not in (text, "n_lines", "n_dropped")]
    docs = df.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(text).alias("text"),
                     F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"))
    lines = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = filter_bits(lines // (min_chars + 1))
    repeated = spark.sparkContext.broadcast(repeat_filter(docs, bits, min_chars))

    def suspects(batches):
        for batch in slices(batches):
            rows = [(row, n, key) for row, t in enumerate(raw_texts(batch.column("text")))
                    for n, line in enumerate(t.split(b"\n"))
                    if has_length(key := line_key(line), min_chars)]
            if not rows:
                continue
            at, numbers, keys = zip(*rows)
            hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
            repeats = np.flatnonzero(holds(repeated.value, hashes))
            rows = pa.array(np.array(at)[repeats])
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(rows), batch.column("text_hash").take(rows),
                pa.array(np.array(numbers, np.int32)[repeats]),
                pa.array([xxhash.xxh3_128_digest(keys[i]) for i in repeats], pa.binary()),
            ], names=["id", "text_hash", "line", "key"])

    found = docs.select("id", "text_hash", "text").mapInArrow(suspects, "id long, text_hash long, line int, key binary")
    shared = (found.groupBy("key").agg(F.countDistinct("id").alias("docs"), F.max("id").alias("keeper"))
              .where(F.col("docs") >= min_docs).select("key", "keeper"))
    dropped = (join_spread(found, shared, "key").where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "text_hash").agg(F.collect_set("line").alias("dropped")))

    joined = docs.alias("a").join(
        dropped.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id"))
        & (F.col("a.text_hash") == F.col("b.text_hash")), "left")
    kept = add_columns(joined.select("a.row", "a.text", "b.dropped"),
                       "text string, n_lines long, n_dropped long", without_lines)
    return kept.select(*[F.col(f"row.`{c}`").alias(c) for c in rest],
                       F.col("text").alias(text), "n_lines", "n_dropped")


def without_lines(batch: pa.RecordBatch) -> list:
    out, total, gone = [], [], []
    for t, dropped in zip(raw_texts(batch.column("text")), batch.column("dropped").to_pylist()):
        lines = t.split(b"\n")
        lost = set(dropped or ())
        total.append(len(lines))
        gone.append(len(lost))
        out.append(b"\n".join(x for n, x in enumerate(lines) if n not in lost) if lost else t)
    return [pa.array(out, pa.binary()).cast(pa.string()), total, gone]


def filter_bits(lines: int) -> int:
    """Eight bits a line, as a power of two between one segment and the largest filter."""
    return min(MOST_FILTER_BITS, max(SEGMENT_BITS, 1 << math.ceil(math.log2(8 * lines + 1))))


def places(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two bits of each hash."""
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)])


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = places(hashes, 8 * len(bitmap))
    return ((bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def repeat_filter(docs: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The Bloom filter of lines seen at least twice, as bytes.

    Every task notes the bits of its lines for both filters, by segments. The
    tasks' notes of a segment meet in one place, where a bit that two of them
    set in the first filter is set in the second.
    """
    def note(batches):
        held: list[np.ndarray] = []
        for batch in slices(batches):
            for t in raw_texts(batch.column("text")):
                keys = {k for line in t.split(b"\n") if has_length(k := line_key(line), min_chars)}
                if keys:
                    held.append(np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64))
            if sum(map(len, held)) > FLUSH_LINES:
                yield from notes(held, bits)
                held = []
        yield from notes(held, bits)

    def merge(batches):
        now, once, twice = None, None, None
        for batch in batches:
            for segment, first, second in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if segment != now:
                    if now is not None:
                        yield segment_row(now, twice)
                    now, once, twice = segment, *np.zeros((2, SEGMENT_BITS), bool)
                first, second = (np.frombuffer(x, np.uint32) for x in (first, second))
                twice[first[once[first]]] = True
                twice[second] = True
                once[first] = True
        if now is not None:
            yield segment_row(now, twice)

    noted = docs.select("text").mapInArrow(note, "segment int, once binary, twice binary")
    merged = (noted.repartition("segment").sortWithinPartitions("segment")
              .mapInArrow(merge, "segment int, twice binary"))
    out = np.zeros(bits // 8, np.uint8)
    for segment, twice in merged.collect():
        at = segment * SEGMENT_BITS // 8
        out[at:at + SEGMENT_BITS // 8] = np.frombuffer(twice, np.uint8)
    return out


def notes(held: list[np.ndarray], bits: int):
    if not held:
        return
    hashes, times = np.unique(np.concatenate(held), return_counts=True)
    once, twice = (np.unique(places(h, bits)) for h in (hashes, hashes[times > 1]))
    edges = np.arange(0, bits + 1, SEGMENT_BITS, dtype=np.uint64)
    cut = [np.searchsorted(x, edges) for x in (once, twice)]
    rows = [(s, *((x[c[s]:c[s + 1]] % np.uint64(SEGMENT_BITS)).astype(np.uint32).tobytes()
                  for x, c in zip((once, twice), cut)))
            for s in range(len(edges) - 1) if cut[0][s + 1] > cut[0][s]]
    segments, once, twice = zip(*rows)
    yield pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(once, pa.binary()),
                                      pa.array(twice, pa.binary())], names=["segment", "once", "twice"])


def segment_row(segment: int, twice: np.ndarray) -> pa.RecordBatch:
    packed = np.packbits(twice, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([packed], pa.binary())],
                                      names=["segment", "twice"])

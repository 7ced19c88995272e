"""Shared pieces of the text operators: Arrow batches in and out of Python
workers, hold-out folds and ragged array arithmetic."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most`` bytes, so that what a worker
    builds beside its rows stays small however long the texts are."""
    for batch in batches:
        step = max(1, batch.num_rows * most // max(batch.nbytes, most))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def add_columns(df: DataFrame, fields: str,
                compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``df`` with the columns of the DDL string ``fields``, which ``compute``
    makes from each Arrow batch. They replace columns of the same name."""
    new = T.StructType.fromDDL(fields)
    taken = {n.lower() for n in new.names}
    kept = [f.name for f in df.schema if f.name.lower() not in taken]
    schema = T.StructType([f for f in df.schema if f.name in kept] + new.fields)
    types = [pa_type(f.dataType) for f in new]

    def run(batches):
        for batch in slices(batches):
            made = [pa.array(v, t) if not isinstance(v, pa.Array) else v.cast(t)
                    for v, t in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + made,
                                             names=kept + new.names)

    return df.mapInArrow(run, schema)


def pa_type(kind: T.DataType) -> pa.DataType:
    """The Arrow type of the Spark types that these operators return."""
    if isinstance(kind, T.ArrayType):
        return pa.list_(pa_type(kind.elementType))
    return {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.DoubleType: pa.float64(),
            T.FloatType: pa.float32(), T.StringType: pa.string(), T.BinaryType: pa.binary(),
            T.BooleanType: pa.bool_()}[type(kind)]


def texts(column: pa.Array) -> list[str]:
    """Strings of a text column; null is the empty text, broken UTF-8 is replaced."""
    return [(b or b"").decode("utf-8", "replace") for b in column.cast(pa.binary()).to_pylist()]


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null is the empty text."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold`` of ``folds`` by the CRC-32 of its id
    written as text. Rows without an id belong to no fold."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def codepoints(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the strings in one array, and each string's length."""
    flat = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), np.uint32)
    return flat, np.array([len(s) for s in strings], np.int64)


def join_spread(left: DataFrame, right: DataFrame, key: str, spread: int = 32) -> DataFrame:
    """Inner join on ``key``, which may be the same in a third of all rows of
    ``left``: each row of the small ``right`` is sent to ``spread`` places, and
    the rows of ``left`` are dealt over them by a hash of all their columns."""
    dealt = left.withColumn("_place", F.pmod(F.xxhash64(*left.columns), F.lit(spread)))
    sent = right.withColumn("_place", F.explode(F.array(*[F.lit(i).cast("long") for i in range(spread)])))
    return dealt.join(sent, [key, "_place"]).drop("_place")

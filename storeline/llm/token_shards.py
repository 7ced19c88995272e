"""Token ids of a corpus in files for training, in the order of the documents.

Spark sorts the documents by id over its partitions; each task encodes its
documents and writes them as shards. A shard is one file: the wavelet matrix of
its tokens, compressed, with the ids and starts of its documents. It can be
read whole or asked for single tokens, for the number of times a token occurs
and for where it occurs, without unpacking the rest.

Files go through PyArrow's file systems, so the folder may lie in a shared
mount or in an object store.
"""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import slices, texts
from storeline.llm.wavelet import WaveletMatrix, write_matrix
from storeline.llm.words import ByteLevelWords, WordTable, cut_words, sums
from storeline.session import scratch_path

SHARD_TOKENS = 1 << 24
END = 0  # the id after each document
TEXT_BYTES = 12 << 20
SHARDS = "part int, number int, path string, n_documents long, n_tokens long"


def read_tokenizer(path: str) -> str:
    """The contents of a tokenizer file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(1)
def word_tokens(tokenizer: str) -> tuple[WordTable, int]:
    """A worker's table of the tokens of words, and the size of the vocabulary."""
    encoder = ByteLevelWords(tokenizer)
    return WordTable(lambda words: {"ids": encoder.encode(words)}), encoder.size


def encode_with_end(strings: list[str], tokenizer: str, end: int = END) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each followed by ``end``, and each text's number of them."""
    table, _ = word_tokens(tokenizer)
    words, codes, n_words = cut_words(strings)
    rows = table.rows(words)[codes]
    ids = table.data["ids"]
    n = sums(ids.counts[rows], n_words)
    out = np.full(int(n.sum()) + len(n), end, np.uint32)
    held = np.ones(len(out), bool)
    held[np.cumsum(n + 1) - 1] = False
    out[held] = ids.take(rows)
    return out, n + 1


def write_shards(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS, end: int = END) -> DataFrame:
    """Write the tokens of all whole texts under ``folder``, in ascending order
    of the integer ``doc_id``, and return one row for each shard.

    ``part`` and ``number`` give the order of the shards. A shard ends after the
    document that fills it. A null text is an empty one and has its end token
    only. Rows without an id come first; rows that share one are ordered by
    their texts' hashes. No documents make no shard. Each attempt of a task
    writes files of its own, and only those of finished tasks are listed.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(tokenizer)  # one vocabulary, of fixed size
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tie = F.xxhash64("text")
    ordered = ordered.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        small = max(word_tokens(sent.value)[1] - 1, end) < 1 << 16
        held: list[tuple] = []
        number = size = 0

        def flush():
            ids, has_id, counts, tokens = (np.concatenate(x) for x in zip(*held))
            name = f"{base}/{part:06}-{number:05}-{uuid.uuid4().hex}.wm"
            with store.open_output_stream(name) as out:
                write_matrix(out, tokens, {"doc_ids": ids, "has_id": has_id, "counts": counts})
            return pa.RecordBatch.from_arrays(
                [pa.array([x], t) for x, t in ((part, pa.int32()), (number, pa.int32()), (os.path.basename(name), pa.string()),
                                               (len(ids), pa.int64()), (len(tokens), pa.int64()))],
                names=["part", "number", "path", "n_documents", "n_tokens"])

        for batch in slices(batches, TEXT_BYTES):
            tokens, counts = encode_with_end(texts(batch.column(1)), sent.value, end)
            tokens = tokens.astype(np.uint16 if small else np.uint32)
            ids = batch.column(0).fill_null(0).to_numpy()
            has_id = batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts)
            first = 0
            while first < len(counts):
                done = int(ends[first - 1]) if first else 0
                last = min(int(np.searchsorted(ends, done + shard_tokens - size)) + 1, len(counts))
                held.append((ids[first:last], has_id[first:last], counts[first:last], tokens[done:ends[last - 1]]))
                size += int(ends[last - 1]) - done
                first = last
                if size >= shard_tokens:
                    yield flush()
                    held, size, number = [], 0, number + 1
        if held:
            yield flush()

    listed = scratch_path(spark, "token-shards")
    ordered.mapInArrow(run, SHARDS).write.parquet(listed)  # the files are written once, here
    return spark.read.schema(SHARDS).parquet(listed).withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def ask_shards(shards: DataFrame, fields: str, answer) -> DataFrame:
    """Rows that ``answer(matrix, start)`` yields as Arrow batches for each
    shard, one task a shard; ``start`` is the number of tokens before it."""
    spark = shards.sparkSession
    rows = sorted(shards.collect())  # a few numbers for each file
    starts = np.cumsum([0] + [r.n_tokens for r in rows]).tolist()
    listed = spark.createDataFrame([(i, r.path, starts[i]) for i, r in enumerate(rows)], "shard int, path string, start long")

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    yield from answer(WaveletMatrix(file), start)

    return listed.repartitionById(max(1, len(rows)), F.col("shard")).mapInArrow(run, fields)


def shard_documents(matrix: WaveletMatrix) -> tuple[pa.Array, np.ndarray]:
    """Ids of a shard's documents, and where each starts in it."""
    ids, counts = matrix.extra["doc_ids"], matrix.extra["counts"]
    return pa.array(ids, mask=~matrix.extra["has_id"]), np.cumsum(counts) - counts


def read_documents(shards: DataFrame) -> DataFrame:
    """All documents, read from the files: ``start`` counts the tokens of all
    documents before, ``token_ids`` holds little-endian unsigned 32-bit integers."""

    def answer(matrix, start):
        ids, starts = shard_documents(matrix)
        tokens, counts = matrix.values(), matrix.extra["counts"]
        cuts = np.flatnonzero(np.diff(starts // (1 << 20), prepend=-1)).tolist() + [len(starts)]
        for a, b in zip(cuts, cuts[1:]):
            whole = tokens[starts[a]:starts[b - 1] + counts[b - 1]].astype("<u4")
            parts = [x.tobytes() for x in np.split(whole, starts[a + 1:b] - starts[a])]
            yield pa.RecordBatch.from_arrays(
                [ids[a:b], pa.array(starts[a:b] + start), pa.array(counts[a:b]), pa.array(parts, pa.binary())],
                names=["doc_id", "start", "n_tokens", "token_ids"])

    return ask_shards(shards, "doc_id long, start long, n_tokens long, token_ids binary", answer)


def count_token(shards: DataFrame, token: int) -> int:
    """How often a token occurs in all files."""

    def answer(matrix, start):
        yield pa.RecordBatch.from_arrays([pa.array([matrix.count(token)], pa.int64())], names=["n"])

    return ask_shards(shards, "n long", answer).agg(F.sum("n")).first()[0] or 0


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """The documents and places, from 0 in each document, where a token occurs."""

    def answer(matrix, start, step=1 << 20):
        ids, starts = shard_documents(matrix)
        for first in range(0, matrix.count(token), step):
            places = matrix.occurrences(token, first, step)
            doc = np.searchsorted(starts, places, side="right") - 1
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), pa.array(places - starts[doc])],
                                             names=["doc_id", "place"])

    return ask_shards(shards, "doc_id long, place long", answer)

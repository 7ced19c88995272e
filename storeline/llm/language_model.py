"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of all training texts. Each shard of the counts is a
pair of arrays, sorted hashes and their numbers, in the shared checkpoint
folder; workers map these files into memory and read only what they look up,
so the model may be larger than any machine's memory.

A bigram's hash is the upper half of its first word's 64-bit hash followed by
that of its second. Words that agree in these 32 bits share their bigrams,
which touches about one word in four billion for every word of the vocabulary.
Counts of single words use all 64 bits.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, in_fold, raw_texts, slices
from storeline.session import checkpoint_root, scratch_path

START, END = np.uint64(1), np.uint64(2)  # before the first word, after the last
HALF = np.uint64(32)
FLUSH_TOKENS = 3_000_000
SHARD_CHARS = 16_000_000
WORDS, PAIRS, FOLLOWERS, CONTEXTS = "words", "pairs", "followers", "contexts"


def token_hashes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens and each text's number of them: words as
    ASCII white space parts them, A-Z in lower case, then one end token."""
    hashes, lengths = [], []
    for text in strings:
        words = text.lower().split()
        hashes += [xxhash.xxh3_64_intdigest(w) for w in words]
        hashes.append(2)
        lengths.append(len(words) + 1)
    return np.array(hashes, np.uint64), np.array(lengths, np.int64)


def pair_hashes(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bigram that ends in each token."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[np.cumsum(lengths) - lengths] = START
    return (before >> HALF << HALF) | (tokens >> HALF)


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def shard_rows(kind: str, keys: np.ndarray, counts: np.ndarray, shards: int):
    """Sorted counts as one row for each shard, which is a range of keys."""
    bits = np.uint64(65 - shards.bit_length())
    shard = (keys >> bits).astype(np.int64) if shards > 1 else np.zeros(len(keys), np.int64)
    cuts = np.searchsorted(shard, np.arange(shards + 1))
    rows = [(kind, s, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
            for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    if rows:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.binary(), pa.binary()))],
            names=["kind", "shard", "keys", "counts"])


COUNTS = "kind string, shard long, keys binary, counts binary"


def discounts(times: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and 3 or more,
    given how many n-grams were counted once, twice, three and four times."""
    n1, n2, n3, n4 = np.maximum(times.astype(float), 1)
    y = n1 / (n1 + 2 * n2)
    d = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


@dataclass
class NgramModel:
    """Totals of a counted corpus, and where its sorted arrays lie."""

    folder: str
    shards: int
    tokens: int = 0  # training tokens
    vocabulary: int = 0  # distinct ones
    pairs: int = 0  # distinct bigrams
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    spare: float = 1.0  # share of the lowest order that all words have alike
    written: frozenset = frozenset()  # kinds and shards that have files

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "_open"}

    def look_up(self, kind: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
        """The numbers stored for each key, zero where it was never counted. A
        file that was written and is gone is an error."""
        opened = self.__dict__.setdefault("_open", {})
        out = np.zeros((len(keys), width), np.int64)
        order = np.argsort(keys)
        ordered = keys[order]
        bits = np.uint64(65 - self.shards.bit_length())
        cuts = np.searchsorted((ordered >> bits).astype(np.int64), np.arange(self.shards + 1)) \
            if self.shards > 1 else [0, len(keys)]
        for shard in range(self.shards):
            a, b = cuts[shard], cuts[shard + 1]
            path = f"{self.folder}/{kind}-{shard}"
            if a == b:
                continue
            if (kind, shard) in self.written:
                if (kind, shard) not in opened:
                    opened[kind, shard] = open_arrays(path, width)
                held, numbers = opened[kind, shard]
                at = np.minimum(np.searchsorted(held, ordered[a:b]), len(held) - 1)
                found = held[at] == ordered[a:b]
                out[order[a:b][found]] = numbers.reshape(-1, width)[at[found]]
        return out if width > 1 else out[:, 0]

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token its count in training and the log10 of its probability
        after the token before it."""
        words, place = np.unique(tokens, return_inverse=True)
        known = self.look_up(WORDS, words)
        follows = self.look_up(FOLLOWERS, words >> HALF << HALF).astype(float)
        lower = (np.maximum(follows - self.word_discounts[np.minimum(follows, 3).astype(int)], 0)
                 / max(self.pairs, 1) + self.spare / (self.vocabulary + 1))[place]
        pairs = pair_hashes(tokens, lengths)
        contexts, at = np.unique(pairs >> HALF << HALF, return_inverse=True)
        total, once, twice, more = self.look_up(CONTEXTS, contexts, 4).astype(float).T
        with np.errstate(divide="ignore", invalid="ignore"):
            back = np.where(total > 0, (np.stack([once, twice, more], 1) @ self.pair_discounts[1:]) / total, 1.0)[at]
            count = self.look_up(PAIRS, pairs).astype(float)
            own = np.where(count > 0, (count - self.pair_discounts[np.minimum(count, 3).astype(int)]) / total[at], 0.0)
        return known[place], np.log10(own + back * lower)


def mounted_path(uri: str) -> str:
    """The path of a shared folder, which every machine must have mounted:
    only files can be mapped into memory."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the language model needs a mounted shared folder, not {parts.scheme}:")
    return unquote(parts.path)


def train(texts: DataFrame, text: str = "text") -> NgramModel:
    """Count all texts (null counts as empty) and write the model to the
    shared checkpoint folder, where it stays as long as results need it."""
    spark = texts.sparkSession
    checkpoint_root(spark)
    chars = texts.agg(F.sum(F.length(text))).first()[0] or 0
    shards = 1 << max(2, (chars // SHARD_CHARS).bit_length())
    folder = mounted_path(scratch_path(spark, "language-model"))
    os.makedirs(folder, exist_ok=True)
    model = NgramModel(folder, shards)

    def count(batches):
        held, size = [], 0

        def flush():
            tokens, lengths = (np.concatenate(x) for x in zip(*held))
            for kind, keys in ((WORDS, tokens), (PAIRS, pair_hashes(tokens, lengths))):
                yield from shard_rows(kind, *np.unique(keys, return_counts=True), shards)

        for batch in slices(batches):
            held.append(token_hashes(raw_texts(batch.column(0))))
            size += len(held[-1][0])
            if size > FLUSH_TOKENS:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    def store(batches):
        """Sum each shard and write it; pass on its totals and, of bigrams,
        how many different words each word follows."""
        for kind, shard, keys, counts in merged(batches):
            write_arrays(f"{folder}/{kind}-{shard}", keys, counts)
            yield totals_row(kind, shard, counts)
            if kind == PAIRS:
                context = keys >> HALF << HALF
                first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
                sums = np.stack([np.add.reduceat(x.astype(np.int64), first) for x in
                                 (counts, counts == 1, counts == 2, counts > 2)], axis=1)
                write_arrays(f"{folder}/{CONTEXTS}-{shard}", context[first], sums)
                yield from shard_rows(FOLLOWERS, *np.unique(keys << HALF, return_counts=True), shards)

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition("kind", "shard").sortWithinPartitions("kind", "shard")

    first = dealt(texts.select(text).mapInArrow(count, COUNTS)).mapInArrow(store, COUNTS).checkpoint()
    last = dealt(first.where(F.col("kind") == FOLLOWERS)).mapInArrow(store, COUNTS)
    totals, written = {kind: np.zeros(6) for kind in (WORDS, PAIRS, FOLLOWERS)}, set()
    for part in (first, last):
        for row in part.where(F.col("kind").startswith("total ")).select("kind", "shard", "keys").collect():
            kind = row.kind.split()[1]
            totals[kind] += np.frombuffer(row["keys"])
            written |= {(kind, row.shard)} | ({(CONTEXTS, row.shard)} if kind == PAIRS else set())
    model.written = frozenset(written)
    model.vocabulary, model.tokens = (int(x) for x in totals[WORDS][4:])
    model.pairs = int(totals[PAIRS][4])
    model.pair_discounts = discounts(totals[PAIRS][:4])
    model.word_discounts = discounts(totals[FOLLOWERS][:4])
    n1, n2 = totals[FOLLOWERS][:2]
    if model.pairs:
        model.spare = float(np.dot([n1, n2, totals[FOLLOWERS][4] - n1 - n2], model.word_discounts[1:]) / model.pairs)
    return model


def merged(batches):
    """Kind, shard, keys and summed counts of rows that are sorted by shard."""
    now, parts = None, []
    for batch in batches:
        for kind, shard, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (kind, shard) != now:
                if parts:
                    yield *now, *add_up(*(np.concatenate(x) for x in zip(*parts)))
                now, parts = (kind, shard), []
            parts.append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64)))
    if parts:
        yield *now, *add_up(*(np.concatenate(x) for x in zip(*parts)))


def totals_row(kind: str, shard: int, counts: np.ndarray) -> pa.RecordBatch:
    """How many keys were counted once to four times, how many there are, and
    the sum of their counts."""
    times = [*((counts == i).sum() for i in range(1, 5)), len(counts), counts.sum()]
    return pa.RecordBatch.from_arrays(
        [pa.array([f"total {kind}"]), pa.array([shard], pa.int64()),
         pa.array([np.array(times, np.float64).tobytes()], pa.binary()), pa.array([b""], pa.binary())],
        names=["kind", "shard", "keys", "counts"])


def write_arrays(path: str, keys: np.ndarray, counts: np.ndarray) -> None:
    """Both arrays under their names at once, so that a task that runs again
    replaces what it wrote by the same. Counts take 32 bits, or 64 where one of
    them needs it."""
    narrow = np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64
    for end, array in (("counts", counts.astype(narrow)), ("keys", keys)):
        own = f"{path}.{uuid.uuid4().hex}"
        array.tofile(own)
        os.replace(own, f"{path}.{end}")


def open_arrays(path: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The arrays that :func:`write_arrays` wrote, mapped into memory."""
    keys = np.memmap(f"{path}.keys", np.uint64, "r")
    size = os.path.getsize(f"{path}.counts") // (len(keys) * width)
    return keys, np.memmap(f"{path}.counts", np.uint32 if size == 4 else np.uint64, "r")


def score_texts(df: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """``df`` with the log10 probability of every whole text in ``score``.

    ``n_tokens`` counts its words and its end, ``n_known`` those seen in
    training. ``base_score`` is what single words with 0.1 added to each count
    give. Perplexity is ``10 ** (-score / n_tokens)``. A null text is empty: it
    has an end only. With nothing learnt every token has probability 1.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> list:
        m = sent.value
        tokens, lengths = token_hashes(raw_texts(batch.column(text)))
        count, log = m.log_probabilities(tokens, lengths)
        starts = np.cumsum(lengths) - lengths
        base = np.log10((count + 0.1) / (m.tokens + 0.1 * (m.vocabulary + 1)))
        return [lengths, np.add.reduceat((count > 0).astype(np.int64), starts),
                np.add.reduceat(base, starts), np.add.reduceat(log, starts)]

    return add_columns(df, "n_tokens long, n_known long, base_score double, score double", run)


def score_held_out(documents: DataFrame) -> DataFrame:
    """Scores of all documents by a model that has not read the fold marked
    ``held_out``."""
    held_out = in_fold("doc_id", 10, 0)
    docs = documents.select("doc_id", "text", held_out.alias("held_out"))
    model = train(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return score_texts(docs, model).drop("text").withColumn("train_tokens", F.lit(model.tokens).cast("long"))

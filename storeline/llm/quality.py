"""Text quality by kernel ridge regression on document statistics.

Random Fourier features turn a Gaussian kernel over a document's statistics
into a linear model. Every partition sums its part of the normal equations,
the driver solves them, and an isotonic curve turns the raw values into
probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, codepoints, in_fold, texts
from storeline.session import checkpoint_root

STATISTICS = (
    "log_chars", "log_words", "word_length", "letters", "capitals", "digits", "spaces", "newlines",
    "sentence_marks", "other_signs", "signs_after_letters", "capital_words", "distinct_words",
    "repeated_lines", "single_letters")
LETTER, CAPITAL, DIGIT, GAP, NEWLINE, MARK, SIGN = 1, 2, 3, 4, 5, 6, 7
FEATURES = 128
CALIBRATION_STEPS = 1000


def character_classes() -> np.ndarray:
    """The class of each code point."""
    out = np.full(0x110000, SIGN, np.uint8)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            out[i] = CAPITAL if c.isupper() else LETTER
        elif c.isdigit():
            out[i] = DIGIT
        elif c.isspace():
            out[i] = NEWLINE if c == "\n" else GAP
        elif c in ".,;:?'’-\"":
            out[i] = MARK
    return out


def statistics(strings: list[str], classes: np.ndarray) -> np.ndarray:
    """One row of :data:`STATISTICS` a text; shares of characters or of words,
    all zero for an empty text."""
    flat, lengths = codepoints(strings)
    kind = classes[flat]
    ends = np.cumsum(lengths)
    before, after = np.roll(kind, 1), np.roll(kind, -1)
    before[(ends - lengths)[lengths > 0]] = GAP
    after[ends[lengths > 0] - 1] = GAP
    gap, letter = (kind == GAP) | (kind == NEWLINE), kind <= CAPITAL
    starts = ~gap & ((before == GAP) | (before == NEWLINE))

    def total(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return (sums[ends] - sums[ends - lengths]).astype(float)

    words = total(starts)
    chars, some = np.maximum(lengths, 1), np.maximum(words, 1)
    alone = starts & ((after == GAP) | (after == NEWLINE))
    split = [s.split() for s in strings]
    lines = [[x for x in s.split("\n") if x] for s in strings]
    return np.stack([
        np.log1p(lengths), np.log1p(words), np.log1p(total(~gap) / some),
        total(letter) / chars, total(kind == CAPITAL) / chars, total(kind == DIGIT) / chars,
        total(kind == GAP) / chars, total(kind == NEWLINE) / chars, total(kind == MARK) / some,
        total(kind == SIGN) / some, total((kind == SIGN) & (before <= CAPITAL)) / some,
        total(starts & (kind == CAPITAL)) / some,
        np.array([len(set(w)) / max(1, len(w)) ** 0.9 for w in split]),
        np.array([1 - len(set(x)) / max(1, len(x)) for x in lines]) * (lengths > 0),
        total(alone) / some], axis=1)


@dataclass
class QualityModel:
    """Everything needed to score a row of statistics."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # the calibration curve: raw values and
    probability: np.ndarray  # their probabilities

    def design(self, stats: np.ndarray) -> np.ndarray:
        """A constant, the standardised statistics and their Fourier features."""
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([np.ones((len(z), 1)), z, waves], axis=1)

    def predict(self, stats: np.ndarray) -> np.ndarray:
        raw = self.design(stats) @ self.weights
        if not len(self.raw):
            return np.clip(raw, 0, 1)
        # A slight slope keeps the order within level stretches of the curve.
        return 0.998 * np.interp(raw, self.raw, self.probability) + 0.001 * (1 + np.clip(raw, -1, 2)) / 1.5


def rows_of(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def fit_quality(labelled: DataFrame, seed: int = 7, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """A model from all rows of ``stats`` and ``label`` (0 or 1).

    ``width`` is the kernel's, in standard deviations of a statistic. With no
    labelled row every text scores one half.
    """
    spark, n = labelled.sparkSession, len(STATISTICS)
    moments = labelled.agg(F.count("*"), *[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop)
                                           for i in range(n)]).first()
    rng = np.random.default_rng(seed)
    model = QualityModel(np.zeros(n), np.ones(n), rng.normal(size=(n, FEATURES)) / width,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(1 + n + FEATURES),
                         np.zeros(0), np.zeros(0))
    model.weights[0] = 0.5
    if not moments[0]:
        return model
    model.mean = np.array(moments[1:n + 1])
    model.scale = np.maximum(np.array(moments[n + 1:]), 1e-3)
    sent = spark.sparkContext.broadcast(model)

    def part(batches):
        total = 0.0
        for batch in batches:
            x = sent.value.design(rows_of(batch.column("stats")))
            joint = np.concatenate([x, batch.column("label").to_numpy()[:, None]], axis=1)
            total = total + x.T @ joint
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    def add(batches):
        total = sum(np.frombuffer(x) for batch in batches for x in batch.column(0).to_pylist())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    # Sums of a fixed size: one a partition, then one for each of a few groups.
    sums = labelled.select("stats", "label").mapInArrow(part, "sums binary").repartition(24).mapInArrow(add, "sums binary")
    total = sum(np.frombuffer(r.sums) for r in sums.collect()).reshape(len(model.weights), -1)
    penalty = ridge * moments[0] * np.eye(len(total)) / FEATURES
    penalty[0, 0] = 0
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    fitted = spark.sparkContext.broadcast(model)
    raw = add_columns(labelled.select("stats", "label"), "raw double", lambda b: [
        fitted.value.design(rows_of(b.column("stats"))) @ fitted.value.weights])
    step = F.round(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "raw")) * CALIBRATION_STEPS)
    bins = raw.groupBy(step.alias("step")).agg(F.avg("raw"), F.avg("label"), F.count("*")).toPandas()
    bins = bins.sort_values("step").to_numpy(float)[:, 1:]
    model.raw, model.probability = isotonic(*bins.T)
    return model


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve nearest to the points: neighbours that fall are merged
    into their mean."""
    blocks: list[list[float]] = []
    for point in zip(x, y, weight):
        blocks.append(list(point))
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            (x1, y1, w1), (x2, y2, w2) = blocks[-2:]
            w = w1 + w2
            blocks[-2:] = [[(x1 * w1 + x2 * w2) / w, (y1 * w1 + y2 * w2) / w, w]]
    return tuple(np.array(blocks)[:, :2].T)


def add_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with its texts' statistics in column ``stats``."""
    classes = df.sparkSession.sparkContext.broadcast(character_classes())
    return add_columns(df, "stats array<double>", lambda b: [
        list(statistics(texts(b.column(text)), classes.value))])


def score_quality(df: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``df`` (with ``stats``) with a score from 0 to 1; null and empty texts
    are scored by their statistics, which are all zero."""
    sent = df.sparkSession.sparkContext.broadcast(model)
    return add_columns(df, f"`{score}` double", lambda b: [
        np.clip(sent.value.predict(rows_of(b.column("stats"))), 0, 1)])


def score_held_out(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores of all documents, learnt without the labels of the fold marked
    ``held_out``; ``predicted`` is 1 from ``threshold`` on."""
    checkpoint_root(documents.sparkSession)
    held_out = in_fold("doc_id", 4, 2)
    docs = add_statistics(documents.select("doc_id", "text", held_out.alias("held_out"))).drop("text").checkpoint()
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out).groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    model = fit_quality(docs.join(known, "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

"""Toxicity by a weighted lexicon.

Texts are folded first: letters of other scripts that look Latin, full-width
letters and digits or signs put in place of letters become plain ones. An
Aho-Corasick automaton then finds the lexicon's words and its exception
phrases in one pass. The lexicon is learnt from labelled documents.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, codepoints, in_fold, texts
from storeline.session import checkpoint_root

# Cyrillic and Greek letters, and the Latin ones that they look like.
LOOKALIKES = dict(zip("авеікмнорстухјѕԁԛԝαβεικνορτυχ", "abeikmhopctyxjsdqwabeikvoptux"))
# Digits and signs, and the letters that they stand for inside a word. The
# letter l is written like i and 1, so all three are folded to i.
SUBSTITUTES = dict(zip("013457$@!|", "oieastsaii"))
SPACE = ord(" ")


def fold_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point the letter it is folded to (a space if none), and
    the letter that it stands for beside other letters (zero if none)."""
    plain = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            c = c.lower()
            if 0xFF00 <= i < 0xFF60 or 0x1D400 <= i < 0x1D800:  # full-width and mathematical letters
                c = unicodedata.normalize("NFKC", c).lower()
            c = LOOKALIKES.get(c, c)
            plain[i] = ord("i" if c == "l" else c[0])
    stands = np.zeros(0x110000, np.uint32)
    for sign, letter in SUBSTITUTES.items():
        stands[ord(sign)] = ord(letter)
    return plain, stands


@dataclass
class Lexicon:
    """Words and phrases in folded form with their weights, and the logistic
    curve that turns a text's weight beyond the usual into a probability."""

    weights: dict[str, float]
    usual: float = 0.0  # weight per word of harmless texts
    slope: float = 1.0
    middle: float = 1.0
    tables: tuple[np.ndarray, np.ndarray] = field(default_factory=fold_tables)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for phrase, weight in self.weights.items():
            self.automaton.add_word(f" {phrase} ", weight)
        if self.weights:
            self.automaton.make_automaton()

    def fold(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Folded code points of all texts, each followed by a space, and each text's end."""
        flat, lengths = codepoints([s + " " for s in strings])
        plain, stands = self.tables
        letters, signs = plain[flat], stands[flat]
        for _ in range(2):  # a sign counts as a letter if one follows it
            inside = np.flatnonzero((signs[:-1] > 0) & (letters[:-1] == SPACE) & (letters[1:] != SPACE))
            letters[inside] = signs[inside]
        return letters, np.cumsum(lengths)

    def measure(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Total weight of what each text holds, and its number of words."""
        letters, ends = self.fold(strings)
        gaps = letters == SPACE
        first = np.concatenate([[not gaps[0]], gaps[:-1] & ~gaps[1:]]) if len(gaps) else gaps
        starts = np.concatenate([[0], np.cumsum(first)])
        words = np.diff(np.concatenate([[0], starts[ends]]))
        total = np.zeros(len(strings))
        if self.weights and len(letters):
            kept = ~gaps | np.concatenate([[True], ~gaps[:-1]])  # one space between words
            where = np.flatnonzero(kept)
            text = " " + letters[kept].tobytes().decode("utf-32-le", "replace")
            hits = list(self.automaton.iter(text))
            if hits:
                at, weight = np.array([h[0] - 1 for h in hits]), [h[1] for h in hits]
                np.add.at(total, np.searchsorted(ends, where[at - 1], side="right"), weight)
        return total, words

    def score(self, strings: list[str]) -> np.ndarray:
        weight, words = self.measure(strings)
        return 1 / (1 + np.exp(np.clip(-self.slope * (self.excess(weight, words) - self.middle), -500, 500)))

    def excess(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Weight beyond what a harmless text of that length has by chance."""
        return weight - self.usual * words


def draw_labelled(documents: DataFrame, labels: DataFrame, per_class: int = 8_000) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``per_class`` labelled
    documents of each class, those whose ids have the least hashes.

    Their ids are few, so they are sent to the documents and no text moves.
    Where an id has several rows, its least text counts.
    """
    place = F.xxhash64(F.lit("lexicon"), "doc_id")
    toxic, clean = (labels.where(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(place, "doc_id").limit(per_class)
                    for kind in (1, 0))
    return (documents.select("doc_id", "text").join(F.broadcast(toxic.unionByName(clean)), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))


def learn_lexicon(labelled: DataFrame, least_contexts: int = 4, least_odds: float = 1.5,
                  certainty: float = 3.0) -> Lexicon:
    """A lexicon from rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    A word counts once for each pair of neighbours that it has, so copies of a
    document have one vote. It enters with its log-odds between the classes
    when those are at least ``least_odds`` and ``certainty`` standard errors
    above zero. A two-word phrase around it that harmless texts hold and toxic
    ones do not becomes an exception.
    """
    spark = labelled.sparkSession
    checkpoint_root(spark)
    sample = labelled.select("doc_id", "toxic", "text").checkpoint()
    if sample.select("toxic").distinct().count() < 2:
        return Lexicon({})
    plain = spark.sparkContext.broadcast(Lexicon({}))

    def triples(batch):
        letters, ends = plain.value.fold(texts(batch.column("text")))
        out, start = [], 0
        for end in ends.tolist():
            words = letters[start:end].tobytes().decode("utf-32-le", "replace").split()
            out.append(sorted({f"{a} {b} {c}" for a, b, c in zip(["."] + words, words, words[1:] + ["."])}))
            start = end
        return [out]

    seen = (add_columns(sample, "triples array<string>", triples)
            .select("toxic", F.explode("triples").alias("triple")).distinct()
            .withColumn("part", F.split("triple", " ")).select(
                "toxic", *[F.col("part")[i].alias(n) for i, n in enumerate(("before", "word", "after"))])
            .checkpoint())
    votes = [F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")]
    all_toxic, all_clean = seen.agg(*votes).first()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (all_clean + 1) / (all_toxic + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    words = dict(seen.groupBy("word").agg(*votes).where(F.col("toxic") >= least_contexts)
                 .where((odds >= least_odds) & (odds > certainty * error)).select("word", odds).collect())
    phrases = dict(words)
    around = seen.where(F.col("word").isin(list(words)))
    for other, phrase in (("before", "{0} {1}"), ("after", "{1} {0}")):
        harmless = (around.where(F.col(other) != ".").groupBy(other, "word").agg(*votes)
                    .where((F.col("toxic") == 0) & (F.col("clean") >= least_contexts)))
        phrases |= {phrase.format(row[other], row["word"]): -words[row["word"]] for row in harmless.collect()}
    return calibrate(Lexicon(phrases), sample)


def calibrate(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """The lexicon with the usual weight and the logistic curve of the sample,
    both classes weighing as much as they have rows."""
    sent = sample.sparkSession.sparkContext.broadcast(lexicon)
    rows = add_columns(sample, "weight double, words long",
                       lambda b: list(sent.value.measure(texts(b.column("text"))))).select(
        "toxic", "weight", "words").toPandas()
    clean = rows[rows.toxic == 0]
    lexicon.usual = max(0.0, clean.weight.sum() / max(1, clean.words.sum()))
    x, y = lexicon.excess(rows.weight.to_numpy(), rows.words.to_numpy()), rows.toxic.to_numpy(float)
    scale = x.std() or 1.0
    beta, design = np.zeros(2), np.stack([np.ones(len(x)), x / scale], axis=1)
    for _ in range(50):  # Newton's method with a small ridge, which bounds separable classes
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        grad = design.T @ (y - p) - 0.01 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, grad)
        beta = beta + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    lexicon.slope = max(beta[1], 1e-6) / scale
    lexicon.middle = -beta[0] / lexicon.slope
    return lexicon


def score_toxicity(df: DataFrame, lexicon: Lexicon, text: str = "text", score: str = "score") -> DataFrame:
    """``df`` with a toxicity score from 0 to 1 for every whole text. A null or
    empty text holds no word and gets the score of a harmless one."""
    sent = df.sparkSession.sparkContext.broadcast(lexicon)
    return add_columns(df, f"`{score}` double", lambda b: [sent.value.score(texts(b.column(text)))])


def score_held_out(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Scores of all documents, learnt without the labels of the fold marked
    ``held_out``; ``predicted`` is 1 from ``threshold`` on."""
    held_out = in_fold("doc_id", 3, 1)
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = documents.select("doc_id", "text")
    lexicon = learn_lexicon(draw_labelled(docs, known))
    return score_toxicity(docs.withColumn("held_out", held_out), lexicon).select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

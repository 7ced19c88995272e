"""Language identification by cross-parsing.

For each language a bounded sample of labelled text becomes a suffix
automaton. A document is cut into the longest phrases that occur in that text;
the language whose text needs the fewest phrases, weighed by what it costs to
point at one, is the prediction.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.rows import add_columns, codepoints, in_fold, texts

SPACE, OTHER = 1, 2  # symbols for anything between letters, and for rare letters
ALPHABET = 64
LANE = 256  # symbols that are parsed in one go
UNKNOWN = "und"


@dataclass
class CrossParser:
    """Suffix automata of all languages in one table of transitions: row
    ``state``, column ``symbol``; state 0 has no way on."""

    languages: list[str]
    symbols: np.ndarray  # symbol of each code point
    steps: np.ndarray
    roots: np.ndarray
    bits: np.ndarray  # what one phrase costs in each language

    @classmethod
    def fit(cls, samples: dict[str, str]) -> CrossParser:
        """An automaton for each language's sample text."""
        letters = Counter(c for s in samples.values() for c in s.lower() if c.isalpha())
        common = {c: i for i, (c, _) in enumerate(letters.most_common(ALPHABET - 3), 3)}
        symbols = np.full(0x110000, SPACE, np.uint8)
        for i in range(0x110000):
            if chr(i).isalpha():
                symbols[i] = common.get(chr(i).lower(), OTHER)
        tables, roots, bits, size = [np.zeros((1, ALPHABET), np.int32)], [], [], 1
        names = sorted(samples)
        for name in names:
            flat, lengths = symbol_rows([samples[name]], symbols)
            table = suffix_automaton(flat.tolist())
            tables.append(np.where(table >= 0, table + size, 0).astype(np.int32))
            roots.append(size)
            size += len(table)
            bits.append(np.log2(len(flat) + 2))
        return cls(names, symbols, np.concatenate(tables), np.array(roots), np.array(bits))

    def phrases(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text takes in each language, and its letters and gaps.

        Texts are parsed in lanes of equal length side by side, so a phrase
        also ends where a lane does: the same for every language."""
        flat, lengths = symbol_rows(strings, self.symbols)
        lanes = -(-lengths // LANE)
        doc = np.repeat(np.arange(len(strings)), lanes)
        nth = np.arange(len(doc)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        starts = (np.cumsum(lengths) - lengths)[doc] + nth * LANE
        sizes = np.minimum(lengths[doc] - nth * LANE, LANE)
        order = np.argsort(-sizes, kind="stable")
        starts, ends = starts[order], -sizes[order]
        width = self.steps.shape[1]
        table, at_root = self.steps.ravel(), self.roots * width
        state = np.zeros((len(order), len(self.languages)), np.int64)
        count = np.zeros(state.shape, np.int32)
        for t in range(LANE):
            live = np.searchsorted(ends, -t)  # lanes with more than t symbols come first
            if not live:
                break
            symbol = flat[starts[:live] + t].astype(np.int64)[:, None]
            after = table[state[:live] * width + symbol]
            ended = after == 0
            count[:live] += ended
            state[:live] = np.where(ended, table[at_root + symbol], after)
        out = np.zeros((len(strings), len(self.languages)))
        np.add.at(out, doc[order], count)
        return out, lengths

    def predict(self, strings: list[str]) -> tuple[list[str], np.ndarray]:
        count, _ = self.phrases(strings)
        cost = count * self.bits / self.bits.mean()
        odds = np.exp(cost.min(axis=1, keepdims=True) - cost)
        named = [any(map(str.isalpha, s)) for s in strings]
        best = cost.argmin(axis=1)
        return ([self.languages[i] if ok else UNKNOWN for i, ok in zip(best, named)],
                np.where(named, odds.max(axis=1) / odds.sum(axis=1), 0.0))


def symbol_rows(strings: list[str], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols with one gap between words, and their new lengths."""
    flat, lengths = codepoints(strings)
    coded = symbols[flat]
    starts = np.cumsum(lengths) - lengths
    kept = np.ones(len(coded), bool)
    kept[1:] = (coded[1:] != SPACE) | (coded[:-1] != SPACE)
    kept[starts[lengths > 0]] = True
    total = np.concatenate([[0], np.cumsum(kept)])
    return coded[kept], total[starts + lengths] - total[starts]


def suffix_automaton(text: list[int]) -> np.ndarray:
    """Transitions between the states of the smallest automaton of all
    substrings; -1 where there is none, state 0 at the start."""
    to: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, p = len(to), last
        to.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in to[p]:
            to[p][c] = new
            p = link[p]
        if p >= 0:
            q = to[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(to)
                to.append(dict(to[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and to[p].get(c) == q:
                    to[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(to), ALPHABET), -1, np.int32)
    for state, steps in enumerate(to):
        table[state, list(steps)] = list(steps.values())
    return table


def fit_languages(df: DataFrame, usable: Column, doc_id: str = "doc_id", text: str = "text",
                  lang: str = "lang", sample_docs: int = 200, sample_chars: int = 30_000) -> CrossParser:
    """A parser learnt from up to ``sample_docs`` texts of each language among
    the ``usable`` rows: those with the least hashes of their ids, and of them
    the first ``sample_chars`` characters in all, an equal share of each text."""
    labelled = df.where(usable & F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = dict(labelled.groupBy(F.col(lang)).count().collect())
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(1 << 40)) / (1 << 40)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 2.0 * sample_docs / n)]) \
        if counts else F.lit(None)
    picked = labelled.where(place < share[F.col(lang)]).select(
        F.col(lang).alias("lang"), F.substring(text, 1, sample_chars).alias("text"),
        place.alias("place")).collect() if counts else []
    samples = {}
    for name in counts:
        rows = sorted((r.place, r.text) for r in picked if r.lang == name)[:sample_docs]
        each = max(1, sample_chars // max(1, len(rows)))
        samples[name] = " ".join(t[:each] for _, t in dict.fromkeys(rows))
    return CrossParser.fit({k: v for k, v in samples.items() if any(map(str.isalpha, v))})


def identify_language(df: DataFrame, parser: CrossParser, text: str = "text",
                      lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``df`` with the predicted language of every whole text and a score from 0
    to 1: the share that the prediction has when each further phrase makes a
    language e times less likely. Ties go to the first name in order. A text
    that is null or has no letter is ``und`` with score 0, and so is every text
    if nothing was learnt."""
    if not parser.languages:
        return df.drop(lang, score).withColumns({lang: F.lit(UNKNOWN), score: F.lit(0.0)})
    model = df.sparkSession.sparkContext.broadcast(parser)
    return add_columns(df, f"`{lang}` string, `{score}` double",
                       lambda batch: list(model.value.predict(texts(batch.column(text)))))


def predict_held_out(df: DataFrame) -> DataFrame:
    """Languages of all documents, learnt without the fold marked ``held_out``."""
    held_out = in_fold("doc_id", 4, 2)
    parser = fit_languages(df, ~held_out & F.col("doc_id").isNotNull())
    return identify_language(df.select("doc_id", "text", held_out.alias("held_out")), parser).drop("text")

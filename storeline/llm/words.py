"""Tokenisation that does each distinct word once.

Public tokenizers spend most of their time on words that they have met before.
Texts are cut before a single space between two words, where no token of a
byte-level or SentencePiece BPE vocabulary spans the cut; the tokenizer sees
every distinct word once, and texts are put together from the words' tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storeline.llm.rows import ranges

# Before a space that stands alone between two words.
CUT = re.compile(r"(?<! )(?= \S)")
# Texts with such a space need more than a split at every space.
CROWDED = re.compile(r" (?=\s|$)")
MOST_WORDS = 700_000
JOINED_WORDS = 20_000


def cut_words(strings: list[str], lead: str = "") -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of the texts, each text's words as indexes into them, and
    each text's number of words. Joined again, they give ``lead`` and the text.

    Without ``lead`` words are also cut before a newline, since the last word of
    a line and the first of the next would make a new word of each line break.
    With it every word begins with a space, as SentencePiece needs it."""
    crowded = np.array([s[:1].isspace() or CROWDED.search(s) is not None or not lead and
                        any(line[-1:].isspace() or not line for line in s.split("\n")[:-1]) for s in strings], bool)
    counts = np.ones(len(strings), np.int64)
    words: list[str] = []
    found: list[tuple[np.ndarray, np.ndarray]] = []  # texts, and their words
    plain = np.flatnonzero(~crowded)
    if len(plain):
        texts = [strings[i] if lead else strings[i].replace("\n", " \n") for i in plain]
        lists = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        ends = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        words = [w if w[:1] == "\n" and not lead else " " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        if not lead:  # the first word of a text has no space before it
            firsts = codes[ends[:-1]]
            own, place = np.unique(firsts, return_inverse=True)
            codes[ends[:-1]] = len(words) + place
            words += [words[i][1:] for i in own]
        counts[plain] = np.diff(ends)
        found.append((plain, codes))
    odd = np.flatnonzero(crowded)
    if len(odd):
        index: dict[str, int] = {}
        cut = [[index.setdefault(w, len(index)) for w in CUT.split(lead + strings[i]) if w] for i in odd]
        counts[odd] = [len(c) for c in cut]
        found.append((odd, np.fromiter((c for text in cut for c in text), np.int64) + len(words)))
        words += index
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.int64)
    for rows, codes in found:
        out[ranges(starts[rows], counts[rows])] = codes
    return words, out, counts


class WordTable:
    """Rows that ``compute`` makes for words, kept from batch to batch. Beyond
    ``most`` words it keeps the half that most batches used, so its memory is
    bounded; the others are made again when they come back."""

    def __init__(self, compute: Callable[[list[str]], dict], most: int = MOST_WORDS):
        self.compute, self.most = compute, most
        self.index: dict[str, int] = {}
        self.used = np.zeros(0, np.int32)
        self.data: dict = {}

    def rows(self, words: list[str]) -> np.ndarray:
        """The row of each word in :attr:`data`."""
        if len(self.index) > self.most:
            self._shrink()
        out = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(out < 0)
        if len(new) or not self.data:
            named = [words[i] for i in new]
            fresh = list(dict.fromkeys(named))
            self.index.update(zip(fresh, range(len(self.index), len(self.index) + len(fresh))))
            out[new] = [self.index[w] for w in named]
            made = self.compute(fresh)
            self.data = {k: join(self.data[k], v) for k, v in made.items()} if self.data else made
            self.used = np.concatenate([self.used, np.zeros(len(fresh), np.int32)])
        self.used[out] += 1
        return out

    def _shrink(self) -> None:
        kept = np.sort(np.argsort(-self.used, kind="stable")[:self.most // 2])
        names = list(self.index)
        self.index = {names[i]: row for row, i in enumerate(kept)}
        self.data = {k: pick(v, kept) for k, v in self.data.items()}
        self.used = self.used[kept]


class Ragged:
    """Lists of numbers in one array."""

    def __init__(self, flat: np.ndarray, counts: np.ndarray):
        self.flat, self.counts = flat, np.asarray(counts, np.int64)
        self.starts = np.cumsum(self.counts) - self.counts

    def take(self, rows: np.ndarray) -> np.ndarray:
        return self.flat[ranges(self.starts[rows], self.counts[rows])]

    def sums(self) -> np.ndarray:
        return sums(self.flat, self.counts)


def sums(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each list whose items lie one after another in ``flat``."""
    total = np.concatenate([[0], np.cumsum(flat, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def join(old, new):
    if isinstance(old, Ragged):
        return Ragged(np.concatenate([old.flat, new.flat]), np.concatenate([old.counts, new.counts]))
    return old + new if isinstance(old, list) else np.concatenate([old, new])


def pick(data, rows: np.ndarray):
    if isinstance(data, Ragged):
        return Ragged(data.take(rows), data.counts[rows])
    return [data[i] for i in rows] if isinstance(data, list) else data[rows]


def ragged(lists: list, dtype) -> Ragged:
    return Ragged(np.fromiter(chain.from_iterable(lists), dtype), [len(x) for x in lists])


class ByteLevelWords:
    """Encodes words with a byte-level BPE tokenizer of the ``tokenizers`` library.

    Most of the library's time on a short text goes into what it returns beside
    the ids. Words that begin with one space or newline are therefore joined to long
    texts, where the same tokens come out, and told apart by the tokens' bytes.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals out the cores
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.encode_special_tokens = True  # their strings inside a text are text
        self.size = self.encoder.get_vocab_size()
        self.bytes = np.zeros(self.size, np.int64)
        for token, i in self.encoder.get_vocab().items():
            self.bytes[i] = len(token)  # one character stands for one byte

    def encode(self, words: list[str]) -> Ragged:
        joined = np.array([1 < len(w) == len(w.strip()) + 1 and w[0] in " \n" for w in words], bool)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        first, last = order[:joined.sum()].tolist(), order[joined.sum():].tolist()
        made = [self._joined([words[i] for i in first[a:a + JOINED_WORDS]]) for a in range(0, len(first), JOINED_WORDS)]
        if last:
            alone = ragged([e.ids for e in self.encoder.encode_batch_fast([words[i] for i in last], add_special_tokens=False)], np.uint32)
            made.append((alone.flat, alone.counts))
        if not made:
            return Ragged(np.zeros(0, np.uint32), np.zeros(0, np.int64))
        return pick(Ragged(*(np.concatenate(x) for x in zip(*made))), np.argsort(order))

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.encoder.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.cumsum(pc.binary_length(pa.array(words, pa.string())).to_numpy().astype(np.int64))
        cuts = np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right")
        return ids, np.diff(cuts, prepend=0)

"""Token files, tokenizer alignment and vector codes against plain versions, on
small rows made up for these tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from storeline.llm import alignment, token_shards, vector_codes
from storeline.llm.wavelet import WaveletMatrix, write_matrix
from storeline.llm.words import ByteLevelWords, WordTable, cut_words

FOLDER = os.environ["TOKENIZER_DIR"]
SIGNS = [" ", " ", "  ", "\n", "\t", "　", "\x1c", "\x85", "a", "the", "b", "'s", "'", "1", "23", ".", "é", "漢",
         "<s>", "<|endoftext|>", "​", "Word", "ing", "▁", "\r", "😀"]


def plain_tokenizer():
    t = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = [None, "", " ", "  two  spaces  ", "x" * 300, "the same", "the same", "\n\n", "word " * 4000]
    return odd + ["".join(rng.choices(SIGNS, k=rng.randrange(30))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "taken", i) for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, start string, n_tokens int").repartition(5)


def test_words_give_the_same_tokens(texts):
    encoder = ByteLevelWords(token_shards.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json")))
    table = WordTable(lambda words: {"ids": encoder.encode(words)}, most=50)  # forgets words all the time
    strings = [t or "" for t in texts]
    for lead in ("", " "):
        for at in range(0, len(strings), 40):
            part = strings[at:at + 40]
            words, codes, counts = cut_words(part, lead)
            rows = np.split(table.rows(words)[codes], np.cumsum(counts)[:-1])
            expected = plain_tokenizer().encode_batch([lead + s for s in part], add_special_tokens=False)
            assert [table.data["ids"].take(r).tolist() for r in rows] == [e.ids for e in expected]


@pytest.mark.parametrize("n", [0, 1, 70_000])
def test_wavelet_matrix_answers_like_the_array(n):
    values = np.minimum(np.random.default_rng(n).zipf(1.4, n), 50_256)
    file = io.BytesIO()
    write_matrix(file, values, {"extra": np.arange(3)})
    file.seek(0)
    matrix = WaveletMatrix(file)
    assert matrix.extra["extra"].tolist() == [0, 1, 2]
    assert (matrix.values() == values).all()
    places = np.random.default_rng(1).integers(0, n, 50) if n else []
    assert matrix.access(places).tolist() == [values[p] for p in places]
    for value in (1, 2, 17, 50_256, 70_000):
        at = np.flatnonzero(values == value)
        assert matrix.count(value) == len(at)
        assert matrix.count(value, n // 3, n // 2) == ((at >= n // 3) & (at < n // 2)).sum()
        assert matrix.occurrences(value).tolist() == at.tolist()
        assert matrix.occurrences(value, 2, 5).tolist() == at[2:7].tolist()


def test_token_files_hold_every_document_in_order(spark, docs, texts, tmp_path):
    tokenizer = token_shards.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))
    shards = token_shards.write_shards(docs, str(tmp_path / "tokens"), tokenizer, shard_tokens=500)
    assert shards.count() > 4
    plain, start, expected = plain_tokenizer(), 0, []
    for i, t in enumerate(texts):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [0]
        expected.append((i * 3, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = sorted((r.doc_id, r.start, r.n_tokens, bytes(r.token_ids)) for r in token_shards.read_documents(shards).collect())
    assert got == expected
    the = plain.encode("the", add_special_tokens=False).ids[0]
    places = [(i, p) for i, _, _, b in expected for p, x in enumerate(np.frombuffer(b, "<u4")) if x == the]
    assert token_shards.count_token(shards, the) == len(places) > 0
    assert sorted(map(tuple, token_shards.find_token(shards, the).collect())) == places


def test_no_documents_make_no_files(spark, docs, tmp_path):
    shards = token_shards.write_shards(docs.limit(0), str(tmp_path / "none"), token_shards.read_tokenizer(
        os.path.join(FOLDER, "byte_bpe_50k.json")))
    assert shards.count() == 0 and token_shards.read_documents(shards).count() == 0


def test_perfect_hash_gives_each_key_its_place():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 31, 5000))
    places = alignment.PerfectHash(keys)
    assert sorted(places(keys).tolist()) == list(range(len(keys)))


def plain_alignment(rows):
    """Groups and links of every text by both tokenizers' own results."""
    a_side, b_side = plain_tokenizer(), sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    a_bytes = ByteLevelWords(a_side.to_str()).bytes

    def piece(i):
        t = b_side.id_to_piece(i)
        return bytes([int(t[3:5], 16)]) if b_side.is_byte(i) else t.replace("▁", " ").encode()

    found, counts = {}, Counter()
    for i, t in rows:
        a = a_side.encode(" " + t, add_special_tokens=False).ids if t else []
        b = b_side.encode(t) if t else []
        if not t or b"".join(map(piece, b)) != (" " + t).encode():
            found[i] = (0, 0, [], [])
            continue
        ends_a = np.cumsum([a_bytes[x] for x in a]).tolist()
        ends_b = np.cumsum([len(piece(x)) for x in b]).tolist()
        groups, links, x, y = [], [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            p, q = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[x:p])) + "|" + ",".join(map(str, b[y:q])))
            links.append((a[p - 1], b[q - 1]))
            x, y = p, q
        counts.update(links)
        found[i] = (len(a), len(b), groups, links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, n_a, n_b, len(g), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, (n_a, n_b, g, links) in sorted(found.items())]


@pytest.mark.parametrize("room", [alignment.TABLE_BYTES, 500])
def test_alignment_matches_a_plain_version(docs, texts, room, monkeypatch):
    monkeypatch.setattr(alignment, "TABLE_BYTES", room)  # small: several passes
    got = alignment.align_corpus(docs, alignment.read_tokenizers())
    assert sorted(map(tuple, got.collect())) == plain_alignment([(i * 3, t) for i, t in enumerate(texts)])


def test_alignment_of_no_documents(docs):
    assert alignment.align_corpus(docs.limit(0), alignment.read_tokenizers()).count() == 0


def plain_codes(rows, parts, entries):
    v = np.array([[int(np.floor(256 * x)) for x in r[1]] for r in sorted(rows)], np.int64).reshape(len(rows), parts, -1)
    codes, errors = np.zeros((len(rows), parts), int), np.zeros(len(rows), int)
    for p in range(parts):
        book = v[:entries, p].copy()
        for last in (False, False, True):
            distance = ((v[:, p, None] - book) ** 2).sum(-1)
            code = distance.argmin(1)
            if not last:
                for e in set(code.tolist()):
                    book[e] = v[code == e, p].sum(0) // (code == e).sum()
        codes[:, p] = code
        errors += distance.min(1)
    return [(r[0], bytes(c.tolist()).hex(), int(e)) for r, c, e in zip(sorted(rows), codes, errors)]


@pytest.mark.parametrize("n,copies", [(3, 0), (700, 0), (300, 400)])
def test_codes_match_a_plain_quantiser(spark, n, copies):
    rng = np.random.default_rng(n)
    vectors = [v.tolist() for v in rng.normal(0, 0.3, (n, 8)).astype(np.float32)] + [[0.5] * 8] * copies
    good = [(i, v) for i, v in enumerate(vectors)]
    bad = [(-1, None), (-2, [None] + [0.0] * 7), (-3, [float("nan")] * 8), (-4, [float("inf")] * 8)]
    df = spark.createDataFrame([(i, v, "taken") for i, v in good + bad], "vec_id long, embedding array<float>, code string").repartition(4)
    coded, books = vector_codes.compress_vectors(df, parts=4, entries=16)
    assert books.shape == (4, min(16, len(good)), 2)
    assert sorted(map(tuple, coded.select("vec_id", "code", "error").collect())) == plain_codes(good, 4, 16)


def test_curve_joins_neighbours():
    cube = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    walk = cube[np.argsort(vector_codes.hilbert_keys(cube, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_no_vectors_have_no_codes(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.code_errors(none, "label").count() == 0

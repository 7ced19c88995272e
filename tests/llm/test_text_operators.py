"""The text operators against plain versions on small made-up rows, odd ones
among them: nulls, empty texts, repeated rows and columns with taken names."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from storeline.llm import (byte_pairs, decontamination, html_text, language, language_model, line_dedup,
                           neighbours, quality, simhash, toxicity)
from storeline.llm.components import connected_components

DOCS = "doc_id long, text string, score string, line int, _host string"
WORDS = [a + b for a in ("ta", "re", "mi", "so", "lu", "ven") for b in ("do", "ra", "ki", "ne", "pol")]


def prose(seed: int, n: int, words=WORDS) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared lines and odd rows."""
    shared = "  This line stands in MANY of the documents, all alike. "
    rows = [(i, f"{prose(i, 60)}\n{shared if i % 2 else shared.lower()}\n{prose(i + 500, 12)}") for i in range(12)]
    rows += [(20, rows[3][1]), (21, rows[3][1].replace("tado", "x", 1)), (22, None), (23, ""), (24, "\n\n"),
             (25, "é" * 50 + "\r\n" + shared), (26, " ".join(["word"] * 30_000)), (None, rows[4][1]), rows[5], (27, "漢字 ok")]
    return spark.createDataFrame([(i, t, "taken", 1, None) for i, t in rows], DOCS)


def test_shared_lines_match_a_plain_count(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    held = defaultdict(set)
    key = lambda line: line.encode().strip(line_dedup.SPACE).lower().decode()
    for i, t in rows:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                held[key(line)].add(i)
    keeper = {k: max(v) for k, v in held.items() if len(v) >= 5}
    expected = sorted(((i, "\n".join(x for x in (t or "").split("\n") if keeper.get(key(x), i) == i))
                       for i, t in rows), key=str)
    got = line_dedup.drop_shared_lines(docs)
    assert set(docs.columns) < set(got.columns)
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == expected
    assert keeper


def test_groups_match_brute_force(docs):
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    prints = {}
    for i, t in ((r.doc_id, r.text) for r in docs.collect()):
        w = (t or "").encode().lower().split()
        h = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64)) if h else 0
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    for r in got:
        assert int(r.fingerprint, 16) == prints[r.doc_id]
        assert r.component_id == min(x for x in group[r.doc_id] if x is not None)


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 20)
    monkeypatch.setattr(simhash, "CELL", 30)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 30)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, 3)) for c in centres for _ in range(12)])
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 4)
    root = {r.node: r.root for r in connected_components(links).collect()}
    parent = {int(p): int(p) for p in prints}
    find = lambda x: x if parent[x] == x else find(parent[x])
    for a in parent:
        for b in parent:
            if (a ^ b).bit_count() <= 4:
                parent[max(find(a), find(b))] = min(find(a), find(b))
    assert {p: root.get(p, p) for p in parent} == {p: find(p) for p in parent}


def test_tokens_equal_the_public_encoder(docs):
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks_path())
    public = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(ranks)
    long = "".join(random.Random(1).choices("theinor", k=2_000))
    for text in (long, "a" * 700, " " * 500 + "x", "don't 漢字 \n\n 12345 <|endoftext|>"):
        assert pairs.encode([text])[0].tolist() == public.encode_ordinary(text)
    tokens = byte_pairs.decode_tokens(byte_pairs.encode_texts(docs, pairs), pairs).collect()
    for r in tokens:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == public.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "") and r.n_tokens * 4 == len(r.token_ids)


def test_language_of_held_out_texts(spark):
    """Two made-up languages with different syllables."""
    other = [w[::-1] + "ß" for w in WORDS]
    rows = [(i, prose(i, 30, WORDS if i % 2 else other), "a" if i % 2 else "b") for i in range(80)]
    frame = spark.createDataFrame([*rows, (90, None, "a"), (91, "12 !!", "b"), (92, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_held_out(frame).collect()}
    assert all(got[i].lang_pred == name and 0 <= got[i].score <= 1 for i, _, name in rows)
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3
    assert language.predict_held_out(frame.limit(0)).count() == 0


def test_passages_are_found_despite_changed_words(spark):
    item = prose(77, 30)
    changed = item.split()
    changed[14] = "other"
    docs = spark.createDataFrame(
        [(1, f"{prose(1, 40)} {item.upper()}! {prose(2, 9)}"), (2, f"{prose(3, 20)} {' '.join(changed)}"), (3, prose(4, 80)),
         (4, None), (5, ""), (None, item), (1, f"{prose(1, 40)} {item.upper()}! {prose(2, 9)}")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, bench)
    assert sorted(((r.doc_id, r.item_id) for r in found.collect()), key=str) == [(1, 7), (2, 7), (None, 7)]
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(docs, bench).collect()) == [3, 4, 5]
    assert found.sparkSession.createDataFrame([], docs.schema).transform(
        lambda d: decontamination.find_overlaps(d, bench)).count() == 0


def test_passages_are_found_wherever_they_begin(spark):
    """Made-up passages: one with every sixth word changed, one of nine words."""
    item, short = prose(70, 30).split(), prose(71, 9)
    rows = []
    for shift in range(6):
        changed = ["other" if i % 6 == shift else w for i, w in enumerate(item)]
        before = ["before"] * shift
        rows += [(shift, " ".join(["before"] * 6 + changed)), (10 + shift, " ".join([*before, short, "after"]))]
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id long, text string"),
                                          spark.createDataFrame([(1, " ".join(item)), (2, short)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 1) for i in range(6)} | {(10 + i, 2) for i in range(6)}


def test_toxic_words_are_learnt_and_found_in_disguise(spark):
    """Made-up labels: documents with the invented insult are toxic."""
    rows = [(i, f"{prose(i, 20)} {'blork' if i % 3 == 0 else 'tado'} {prose(i + 999, 20)}", int(i % 3 == 0)) for i in range(240)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = lexicon.score([f"{prose(5, 30)} {w} {prose(6, 9)}" for w in ("blork", "BL0RK", "blоrk!", "tado")] + [""])
    assert (scores[:3] > 0.7).all() and (scores[3:] < 0.5).all()
    assert toxicity.learn_lexicon(spark.createDataFrame([], "doc_id long, text string, toxic int")).weights == {}


def test_toxicity_learns_from_a_bounded_draw_of_labelled_texts(spark):
    """Made-up labels, an id with two texts and one without a document."""
    docs = spark.createDataFrame([(i, f"text {i}", 1) for i in range(40)] + [(0, "older", 1), (None, None, 1)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(41)] + [(None, 1)], "doc_id long, toxic int")
    every = toxicity.draw_labelled(docs, labels).collect()
    assert sorted(r.doc_id for r in every) == list(range(40))
    assert {r.text for r in every if r.doc_id == 0} == {"older"}
    few = toxicity.draw_labelled(docs, labels, per_class=6).collect()
    assert sum(r.toxic for r in few) <= 6 and len(few) <= 12 and {r.doc_id for r in few} < set(range(40))


def test_quality_of_held_out_texts(spark):
    """Made-up labels: shouted lists are of low quality."""
    rows = [(i, prose(i, 40).upper().replace(" ", "!! ") if i % 4 == 0 else prose(i, 40).capitalize() + ".") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None) for i, _ in rows] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    got = quality.score_held_out(docs, labels).collect()
    assert len(got) == 202 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 4 != 0) for r in got if r.held_out and r.doc_id < 900)
    assert {r.score for r in quality.score_held_out(docs, labels.limit(0)).collect()} == {0.5}
    x, y = quality.isotonic(np.arange(4.0), np.array([0, 2, 1, 3.0]), np.ones(4))
    assert y.tolist() == [0, 1.5, 3] and x.tolist() == [0, 1.5, 3]


def test_language_model_probabilities_add_up(spark, docs):
    model = language_model.train(docs.select("text"))
    counts = defaultdict(int)
    for r in docs.collect():
        for w in [*(r.text or "").encode().lower().split(), b"\n"]:
            counts[w] += 1
    assert (model.tokens, model.vocabulary) == (sum(counts.values()), len(counts))
    for before in (b"tado", b"never-seen"):
        words = [w for w in counts if w != b"\n"]
        tokens, lengths = language_model.token_hashes([before + b" " + w for w in words])
        log = model.log_probabilities(tokens, lengths)[1].reshape(-1, 3)[:, 1]
        end, sizes = language_model.token_hashes([before])
        total = (10 ** log).sum() + 10 ** model.log_probabilities(end, sizes)[1][1]
        assert 1 - model.spare / (model.vocabulary + 1) - 1e-9 <= total <= 1  # the rest is for unknown words
    scored = language_model.score_texts(docs, model).collect()
    assert all(r.n_known == r.n_tokens and r.score < 0 for r in scored)


def test_main_text_of_a_page(spark):
    """Made-up pages of one host; the slogan stands on all of them."""
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>menu</a></nav>'
            '<div class="slogan">Best prices</div><div><h1>Title {0} &amp; more</h1><p>one <b>t</b>wo<p>last&nbsp;{0}'
            '</div><div id="comments"><p>first!</div><form>mail</form><footer>f</footer>')
    rows = [(i, "http://a.example/x", page.format(prose(i, 5)), "taken") for i in range(80)]
    pages = spark.createDataFrame([*rows, (90, None, None, None), (91, "", "<p", None)], "page_id long, url string, html string, _host string")
    got = {r.page_id: r for r in html_text.extract_main_text(pages).collect()}
    assert got[3].text == f"Title {prose(3, 5)} & more one two last {prose(3, 5)}" and got[3].n_chars == len(got[3].text)
    assert got[90].text == got[91].text == ""


def main_texts(spark, pages: list[str]) -> list[str]:
    """Main text of the pages of one host."""
    rows = [(i, "http://b.example/x", page) for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in html_text.extract_main_text(frame).orderBy("page_id").collect()]


def test_layout_names_do_not_remove_the_main_text(spark):
    """Made-up pages whose layout has names that also mark asides."""
    said = [prose(i, 40) for i in range(12)]
    aside = '<div class="sidebar">{0}</div><div class="slogan">Best prices</div>'
    for around in ('<article class="post comments-open">{1}</article>', '<div class="content has-sidebar">{1}</div>',
                   '<form id="page">{1}</form>'):
        page = "<body><nav>menu {0}</nav>" + around + aside
        assert main_texts(spark, [page.format(prose(i + 50, 3), t) for i, t in enumerate(said)]) == said
        assert main_texts(spark, [(page + "</body>").format("tado", said[0])])[0].startswith(said[0])
    cards = "<div>{0}</div><article>{1}</article>"
    assert main_texts(spark, [cards.format(t, f"card {i}") for i, t in enumerate(said)]) == [
        f"{t} card {i}" for i, t in enumerate(said)]


def test_counts_of_a_very_common_word(tmp_path):
    keys, counts = np.array([3, 9], np.uint64), np.array([5_000_000_000, 2])
    language_model.write_arrays(str(tmp_path / "words-0"), keys, counts)
    model = language_model.NgramModel(str(tmp_path), 1, written=frozenset([("words", 0)]))
    assert model.look_up("words", np.array([9, 4, 3], np.uint64)).tolist() == [2, 0, 5_000_000_000]


def test_missing_model_files_are_an_error(spark, docs):
    model = language_model.train(docs)
    assert language_model.score_texts(docs, model).where("n_known > 1").count() > 0
    model.folder += "-moved"
    with pytest.raises(Exception, match="No such file"):
        language_model.score_texts(docs, model).collect()


def test_long_comments_and_menus_go_and_titles_stay(spark):
    """Made-up pages of a host with five of them: comments and menu are longer than the article."""
    page = ('<body class="home"><ul class="main-menu"><li>{menu}</li></ul><div>we sell lamps</div><article class="post comments-open">'
            '<header class="entry-header"><h1>{title}</h1></header><p>{text} <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p></article>'
            '<div class="c{i} comments">{talk}</div></body>')
    made = [{"title": prose(i, 4), "text": prose(i + 40, 60), "talk": prose(i + 80, 200), "menu": prose(i + 9, 90), "i": "abcde"[i]} for i in range(5)]
    assert main_texts(spark, [page.format(**m) for m in made]) == [f"{m['title']} {m['text']} x=2" for m in made]


def test_lists_of_branches_do_not_grow_with_random_names(spark):
    names = [chr(97 + i % 26) + chr(97 + i // 26) for i in range(200)]
    frame = spark.createDataFrame([(f'<p>{prose(i, 30)}</p><div class="{n} ad">{prose(i, 3)}</div>', 1, 2) for i, n in enumerate(names)],
                                  "html string, _host int, _removed int")
    assert html_text.template_branches(frame, F.lit("h")).count() == 0
    got = html_text.extract_main_text(frame.withColumn("url", F.lit(None).cast("string")))
    assert {r.text for r in got.collect()} == {prose(i, 30) for i in range(200)} and {"_host", "_removed"} < set(got.columns)


def test_copies_of_a_page_do_not_make_its_host_a_template(spark):
    """Made-up pages: one is stored 300 times, five others once."""
    said = [prose(0, 20)] * 300 + [prose(i, 20) for i in range(1, 6)]
    assert main_texts(spark, [f"<body><article><p>{t}</p></article></body>" for t in said]) == said


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (910, [0.0] * 16), (920, [float("nan")] * 16), (None, rows[1][1]), rows[7]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 10):
        near = np.round(unit @ unit[q], 12)
        near[q] = -2
        best = np.lexsort((np.arange(400), -near))[:5].tolist()
        hits += len({i for i, _ in got[q]} & set(best))
        assert all(s == pytest.approx(near[i]) for i, s in got[q]) and len(got[q]) == 5
    assert hits >= 0.9 * 200 and set(got) == set(range(0, 400, 10))
    assert [i for i, _ in got[0]] == [50, 51, 52, 53, 54]


def test_neighbours_among_near_copies(spark):
    """Random vectors, 300 of them copies of one with a little noise."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(900, 24))
    vectors[:300] = vectors[0] + rng.normal(scale=2e-3, size=(300, 24))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T - 3 * np.eye(len(unit))
    hits = [r.vec_id in np.argsort(-close[r.query_id])[:5] for r in found if r.query_id < 300]
    assert len(hits) == 150 and sum(hits) >= 0.9 * 150


def test_neighbours_are_found_across_the_parts_of_crowded_groups(spark, monkeypatch):
    """Random vectors, many more than the pivots can part."""
    monkeypatch.setattr(neighbours, "PIVOTS", 2)
    monkeypatch.setattr(neighbours, "GROUP", 50)
    vectors = np.random.default_rng(6).normal(size=(1_000, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T - 3 * np.eye(len(unit))
    assert sum(r.vec_id in np.argsort(-close[r.query_id])[:5] for r in found) >= 0.9 * 250


def test_texts_stay_where_no_document_names_its_language(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some words", None), (2, "12 - 34", None), (3, None, None)],
                                 "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_pipeline_keeps_the_columns_of_documents(spark, small_root):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(small_root, "documents.parquet"))
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, small_root)
        assert out.columns == docs.columns
    tokens = corpus_pipeline.run(spark, small_root)
    assert 0 < tokens.count() <= docs.count() and tokens.where("not round_trip").count() == 0

import math
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from solwind.llm import quality_net, suffix_tree, vector_search
from solwind.llm.html_text import extract_text, main_text
from solwind.llm.language_id import identify_languages, train_language_model
from solwind.llm.quality_net import score_quality, train_quality_model
from solwind.llm.samples import labelled_sample
from solwind.llm.suffix_tree import DEPTH, contexts, score_texts, symbol_probabilities
from solwind.llm.vector_search import dual_tree_search, top_k
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: plain ones, and ones in a second alphabet or littered with symbols."""
    other = str.maketrans("aeiourstn", "äöüßyzkwj")
    rows = [(i, sentence(i, 60).translate(other) if i % 2 else sentence(i, 60), ["en", "xx"][i % 2]) for i in range(120)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_texts(labelled, docs):
    model = train_language_model(labelled.filter("doc_id < 80"))
    found = identify_languages(labelled, model).filter("doc_id >= 80")
    assert found.filter("lang_pred != lang or not lang_accepted").count() == 0
    odd = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].lang_score == 0 for i in (4, 5, 6))
    assert all(0 <= r.lang_score <= 1 for r in odd.values()) and len(odd) == docs.count()
    assert train_language_model(labelled.limit(0)) is None
    assert identify_languages(docs, None).filter("lang_pred != 'und'").count() == 0


def test_quality_of_held_out_texts(labelled, docs):
    noisy = labelled.withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.regexp_replace("text", " ", "### ")).otherwise(F.col("text")))
    labels = labelled.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scored = score_quality(noisy, train_quality_model(noisy, labels.filter("doc_id < 80"))).filter("doc_id >= 80").join(labels, "doc_id")
    assert scored.filter("(quality_score >= 0.5) != (quality = 1)").count() <= 1
    model = train_quality_model(noisy, labels)
    assert score_quality(docs, model).filter("quality_score between 0 and 1").count() == docs.count()
    assert train_quality_model(noisy, labels.limit(0)) is None


def test_labelled_sample_is_bounded_and_repeatable(labelled):
    few = labelled_sample(labelled, "lang", 7, 1)
    assert {r["lang"]: r["count"] for r in few.groupBy("lang").count().collect()} == {"en": 7, "xx": 7}
    assert sorted(few.collect()) == sorted(labelled_sample(labelled.repartition(3), "lang", 7, 1).collect())


def tree_by_hand(seen):
    """The probability of packed symbols under the tree of all contexts that pass the divergence test."""
    nodes, below = [Counter() for _ in range(DEPTH + 1)], [defaultdict(dict) for _ in range(DEPTH + 1)]
    for p in seen:
        for d in range(DEPTH + 1):
            nodes[d][p & ((1 << 8 * (d + 1)) - 1)] += 1
    for d in range(DEPTH + 1):
        for key, n in nodes[d].items():
            below[d][key >> 8][key] = n

    def share(key, d):
        return nodes[d][key] / sum(below[d][key >> 8].values()) if d >= 0 else 1 / 256

    def probability(p, d=DEPTH):
        if d < 0:
            return 1 / 256
        key = p & ((1 << 8 * (d + 1)) - 1)
        follow, shorter = below[d].get(key >> 8, {}), probability(p, d - 1)
        total, kinds = sum(follow.values()), len(follow)
        gain = sum(n * math.log(n / total / share(k & ((1 << 8 * d) - 1), d - 1)) for k, n in follow.items())
        if not total or d and gain <= kinds * math.log(total) / 2:
            return shorter
        return (follow.get(key, 0) + kinds * shorter) / (total + kinds)

    return probability


def test_next_symbol_probabilities_sum_to_one_and_equal_brute_force(spark):
    seen = contexts(pa.array([*["abracadabra abracadabra"] * 9, "abc", None]))[0].tolist()
    keys = Counter(seen)
    asked = [sum(b << 8 * (DEPTH - i) for i, b in enumerate(c)) for c in (b"\0\0\0\0\0", b"adabr", b"xxabr", b"zzzzz")]
    rows = [(k, keys[k], 1) for k in {*keys, *(a | b for a in asked for b in range(256))}]
    found = {r.key: r.p for r in symbol_probabilities(spark.createDataFrame(rows, "key long, n long, used long")).collect()}
    by_hand = tree_by_hand(seen)
    assert len(found) == len(rows) and all(np.isclose(p, by_hand(k), rtol=1e-9) for k, p in found.items())
    for above in asked:
        assert np.isclose(sum(found[above | b] for b in range(256)), 1)


def test_scores_are_the_same_however_little_each_task_holds(docs, monkeypatch):
    few = docs.filter("doc_id not in (10, 24)")
    training = few.filter("doc_id % 2 = 0")
    whole = {r.doc_id: r.score for r in score_texts(few, training).collect()}
    monkeypatch.setattr(suffix_tree, "HELD_SYMBOLS", 50)
    assert {r.doc_id: r.score for r in score_texts(few, training).collect()} == pytest.approx(whole, rel=1e-9)
    by_hand = tree_by_hand([p for r in training.collect() for p in contexts(pa.array([r.text], pa.string()))[0].tolist()])
    text = few.filter("doc_id = 13").first().text
    assert whole[13] == pytest.approx(sum(math.log10(by_hand(p)) for p in contexts(pa.array([text]))[0].tolist()), rel=1e-9)


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_dual_tree_search_equals_brute_force(spread):
    random = np.random.default_rng(2)
    data = np.floor(1024 * (random.normal(size=(12, 8))[random.integers(0, 12, 900)] + spread * random.normal(size=(900, 8))))
    ids = random.permutation(900)
    found = dual_tree_search(ids[:90], data[:90], ids, data, 5)
    expected = []
    for i, q in zip(ids[:90], data[:90]):
        score = (data @ q).astype(int)
        expected += [(i, ids[j], score[j]) for j in [j for j in np.lexsort((ids, -score)) if ids[j] != i][:5]]
    assert sorted(found) == sorted(expected)


def test_clustered_search_visits_few_cells_and_equals_brute_force(spark, monkeypatch):
    for name, size in {"CELL": 40, "DATA_BLOCK": 25, "QUERY_BLOCK": 7}.items():
        monkeypatch.setattr(vector_search, name, size)
    asked = []
    search = vector_search._search
    monkeypatch.setattr(vector_search, "_search", lambda data, queries, *rest, **kw: asked.append(queries.count()) or search(data, queries, *rest, **kw))
    random = np.random.default_rng(4)
    centres = 3 * np.eye(12)
    data = centres[np.minimum(random.integers(0, 18, 600), 11)] + 0.05 * random.normal(size=(600, 12))  # one cluster holds over a third
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = sorted(map(tuple, top_k(vectors, F.col("vec_id") % 10 == 0, k=5).collect()))
    whole, expected = np.floor(1024 * data), []
    for i in range(0, 600, 10):
        score = (whole @ whole[i]).astype(int)
        best = [j for j in np.argsort(-score, kind="stable") if j != i][:5]
        expected += [(i, rank, j, score[j]) for rank, j in enumerate(best, 1)]
    assert found == expected
    assert asked[0] == 60 and asked[1] < 60 * 4  # of 15 cells


def test_search_leaves_out_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, []), (7, [0.5, 2.0, 1.0]), (None, [9.0, 9.0]), (8, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = top_k(vectors, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1 << 20), (0, 2, 2, 1 << 20), (0, 3, 8, -(1 << 20))]
    assert top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We use cookies on this site and on all of the others</div>
        <h1>A &amp; B</h1><p>This is the story of a man who went to the sea&nbsp;and was <b>not</b> seen again.<p>Short.
        <script>var t = "</p>"</script><p>It was said that he had a boat, and that the boat was as old as the hills.</p>
        <section id=comments><p>I was there and it was not like this at all, so there it is.</p></section>
        <footer>The end of it and of us all, as it was and as it will be.</footer>"""
    assert main_text(page) == ("A & B This is the story of a man who went to the sea and was not seen again. Short. "
                               "It was said that he had a boat, and that the boat was as old as the hills.")
    assert main_text("<article><header><h1>x</h1></header><p>zzz ### qqq</article><div>More</div><aside>no</aside>") == "x zzz ### qqq More"
    assert [main_text(x) for x in (None, "", "<", "a < b", "<p", "<!-- x")] == ["", "", "<", "a < b", "<p", ""]
    assert main_text("<a" * 50_000) != "" and main_text('<p class="' * 5_000) is not None
    pages = spark.createDataFrame([(1, "u", None, "old"), (2, "u", "<p>x", "old")], "page_id long, url string, html string, text string")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == ["", "x"]


def test_names_that_only_mention_an_aside_keep_their_text():
    text = "It was said that he had a boat, and that the boat was as old as the hills."
    for name in ("content with-sidebar", "no-sidebar", "has-comments", "sidebar-left"):
        assert main_text(f'<div class="{name}"><article><h2 class="section-header">Boats</h2><p>{text}</p></article></div>') == f"Boats {text}"
    assert main_text(f'<div class="content with-sidebar"><p>{text}</p></div>') == text
    assert main_text(f'<form id="search"><main><p>{text}</p></main></form>') == text
    for aside in ('<div class="site-footer">', '<div class="box sidebar-left">', '<div id=comments><article class="comment">'):
        assert main_text(f"<p>{text}</p>{aside}<p>I was there and it was not like this at all, so there it is.</p></article></div>") == text


def test_long_blocks_are_text_in_any_language():
    russian = "Старый рыбак каждое утро выходил к морю, чинил сети и рассказывал детям длинные истории о далёких островах."
    polish = ("Stary rybak każdego ranka wychodził nad morze, naprawiał sieci i opowiadał dzieciom długie historie "
              "o dalekich wyspach, których nikt prócz niego nigdy nie widział.")
    chinese = "老渔夫每天早晨都到海边去，修补渔网，给孩子们讲述遥远岛屿的漫长故事，那些岛屿除了他以外从来没有人见过。"
    for text in (russian, polish, chinese):
        assert main_text(f"<nav><a href=/>Menu</a></nav><div>{text}</div><footer>2020</footer>") == text


def test_no_text_is_lost_after_scripts_and_unclosed_elements():
    text = "This is the story of a man who went to the sea and was not seen again by his people."
    assert main_text(f"<p>{'İ' * 12} {text}</p><SCRIPT>x</Script ><p>{text}</p>") == f"{'İ' * 12} {text} {text}"
    start = time.perf_counter()
    assert main_text("<svg>" * 400_000 + f"<p>{text}</p>") == text
    assert time.perf_counter() - start < 20


def test_quality_filters_start_at_every_byte():
    random = np.random.default_rng(3)
    model = quality_net.QualityModel(random.normal(size=(256, quality_net.SIZE)).astype(np.float32),
                                     random.normal(size=(quality_net.WIDTH * quality_net.SIZE, quality_net.FILTERS)).astype(np.float32),
                                     np.zeros(quality_net.FILTERS, np.float32), np.ones(quality_net.FILTERS + 1, np.float32))
    part = random.integers(0, 256, (3, quality_net.CHUNK), np.uint8)
    found = model.responses(part)
    assert found.shape[1] == quality_net.CHUNK - quality_net.WIDTH + 1
    for chunk in range(3):
        for at in range(found.shape[1]):
            assert np.allclose(found[chunk, at], model.bytes[part[chunk, at : at + quality_net.WIDTH]].ravel() @ model.filters, atol=1e-3)

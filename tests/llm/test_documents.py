import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each_group, remove_common_lines
from solwind.llm.components import connected_components
from solwind.llm.line_dedup import drop_common_lines
from solwind.llm.mixing import min_cost_flow, mix_sources, nearest_sum, weighted_targets
from solwind.llm.ngram_join import linked_pairs, near_duplicates
from solwind.llm.packing import best_boundaries, pack_documents
from solwind.llm.quality_rules import ablation, apply_policy, measure
from solwind.llm.seen_filters import contains, seen_filter
from solwind.llm.suffix_tree import score_texts
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(df):
    return {r[0]: r for r in df.collect()}


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if similar(sets[a], sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = rows(near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_within_one_group_connect_what_brute_force_connects():
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 62, 60).astype(np.uint64)
    sets = [np.unique(np.where(random.random(60) < share, random.integers(0, 1 << 62, 60).astype(np.uint64), base))
            for share in random.random(50) * 0.3]
    parent = list(range(50))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in linked_pairs(list(range(50)), sets, list(range(50)), [0] * 50, 75):
        assert similar(set(sets[a]), set(sets[b]))
        parent[root(a)] = root(b)
    assert all(root(a) == root(b) for a, b in combinations(range(50), 2) if similar(set(sets[a]), set(sets[b])))


def test_components_of_chains_loops_and_stars(spark):
    links = [(i + 1, i) for i in range(1, 30)] + [(50, 50), (60, 70), (70, 60), (61, 70)] + [(100, i) for i in range(101, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {60: 60, 61: 60, 70: 60} | {i: 100 for i in range(100, 140)}


def test_seen_filters_miss_no_key(spark):
    keys = spark.range(0, 4000).select(F.xxhash64(F.col("id") % 3000).alias("key")).repartition(7)
    twice = seen_filter(keys, 1 << 20, times=2)
    held = contains(twice, np.array([r[0] for r in spark.range(3000).select(F.xxhash64("id")).collect()]))
    assert held[:1000].all() and held[1000:].mean() < 0.02


def test_common_lines_equal_brute_force(docs):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    seen = Counter(k for t in texts.values() for k in {key(line) for line in t.split("\n")} if k)
    cleaned = drop_common_lines(docs)
    assert sorted(cleaned.columns) == sorted([*docs.columns, "n_dropped"])
    for i, r in ((r.doc_id, r) for r in cleaned.collect()):
        kept = [line for line in texts[i].split("\n") if seen[key(line)] < 10]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), texts[i].count("\n") + 1, texts[i].count("\n") + 1 - len(kept))
    first = drop_common_lines(docs, keep_first=True).filter("n_dropped > 0").agg(F.min("doc_id")).first()[0]
    assert first == 13  # document 12 is the first with the shared line


def test_one_of_many_copies_stays_whole(spark):
    copied = f"{sentence(3, 40)}\n\n{sentence(4, 40)}"
    texts = [*[copied] * 12, f"{sentence(3, 40)}\n{sentence(5, 40)}"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    cleaned = remove_common_lines(spark, docs, "")
    assert {tuple(r) for r in cleaned.collect()} == {(0, copied, len(copied)), (12, sentence(5, 40), len(sentence(5, 40)))}
    assert {r.doc_id for r in keep_one_of_each_group(spark, cleaned, "").collect()} == {0, 12}


def test_nearest_sum_equals_brute_force():
    random = np.random.default_rng(8)
    for _ in range(60):
        sizes = random.integers(1, 300, random.integers(1, 9)).tolist()
        wanted = random.uniform(0, sum(sizes))
        best = min(abs(sum(some) - wanted) for n in range(len(sizes) + 1) for some in combinations(sizes, n))
        assert abs(abs(sum(sizes[i] for i in nearest_sum(sizes, wanted)) - wanted) - best) < 1e-9


def test_each_source_comes_near_its_target(spark):
    # Source a has a few texts longer than its whole quota, beside many short ones.
    sizes = [("a", 900), ("a", 800), ("a", 700), *[("a", 10)] * 60, *[("b", 7)] * 500, *[("c", n) for n in (50, 90, 130, 170, 210)]]
    docs = spark.createDataFrame([(i, "word " * n, source) for i, (source, n) in enumerate(sizes)], "doc_id long, text string, source string")
    mix = mix_sources(docs, [1, 5, 1], share=0.5).collect()
    for source in "abc":
        mine = [r for r in mix if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 20
    assert any(r.taken for r in mix if r.source == "a" and r.size == 10)


def test_mix_meets_targets_and_repeats(docs):
    mix = rows(mix_sources(docs, [5, 2, 1]))
    assert all(r.taken == r.size * r.copies and 0 <= r.copies <= 2 for r in mix.values())
    assert all(r.size == len(WORD.findall(t or "")) for r, t in ((mix[d.doc_id], d.text) for d in docs.collect()))
    assert mix == rows(mix_sources(docs.repartition(5), [5, 2, 1]))
    assert mix_sources(docs.limit(0), [1]).count() == 0
    assert weighted_targets({"a": 10, "b": 100, None: 100}, {"a": 5, "b": 2, None: 1}, 150, 2) == {"a": 20.0, "b": 260 / 3, None: 130 / 3}


def test_flow_prefers_first_copies():
    arcs = [("s", "x", 10, 0), ("s", "x", 10, 1), ("s", "y", 10, 0), ("s", "y", 10, 1), ("x", "A", 20, 0), ("y", "A", 20, 0), ("A", "t", 18, 0)]
    flow = min_cost_flow(arcs, "s", "t")
    assert flow[0] + flow[2] == 18 and flow[1] == flow[3] == 0


def test_bucket_boundaries_are_optimal():
    levels, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])

    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(levels, counts))

    best = min(padded([*some, 30]) for some in combinations(levels[:-1].tolist(), 2))
    assert padded(best_boundaries(levels, counts, 3)) == best


def test_batches_fit_the_budget(docs):
    packed = pack_documents(docs, buckets=4, budget=100)
    assert packed.filter("n_tokens > padded").count() == 0 and packed.count() == docs.count()
    full = packed.groupBy("bucket", "shard", "batch").agg(F.count("*").alias("n"), F.first("padded").alias("padded"))
    assert full.filter("n > 1 and n * padded > 100").count() == 0
    assert pack_documents(docs.limit(0)).count() == 0


def test_rules_equal_brute_force(docs):
    ledger = measure(docs)
    found = rows(ledger)
    for d in docs.collect():
        text = d.text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[d.doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
    kept = apply_policy(ledger, 1)
    assert kept.filter("kept != (n_words >= 10 and 100 * n_repeat_words <= 20 * n_words)").count() == 0
    few = rows(ablation(ledger, 1))["too_few_words"]
    assert few.fails == few.only_this == ledger.filter("n_words < 10").count()


def test_language_model_counts_and_probabilities(docs):
    training = docs.filter("doc_id % 2 = 0")
    texts = {r.doc_id: (r.text or "").encode().lower().split() for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 2 == 0 for w in [*t, None])
    total, below = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    scored = rows(score_texts(docs, training))
    for i, t in texts.items():
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t) + 1, sum(counts[w] > 0 for w in [*t, None]), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.1) / below) for w in [*t, None]), rel_tol=1e-9)
        assert r.score < 0
    assert scored[13].score > scored[13].base_score  # unseen, but of the same kind
    assert score_texts(docs, docs.limit(0)).count() == docs.count()


def test_common_lines_go_from_documents_with_other_columns(docs):
    named = docs.withColumn("id", F.lit(1)).withColumn("key", F.lit(2))
    plain, left = rows(drop_common_lines(docs)), rows(drop_common_lines(named))
    assert {i: (r.text, r.n_dropped) for i, r in left.items()} == {i: (r.text, r.n_dropped) for i, r in plain.items()}
    assert {(r.id, r.key) for r in left.values()} == {(1, 2)}
    assert drop_common_lines(named.limit(0)).count() == 0

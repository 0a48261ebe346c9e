import re
from collections import Counter, defaultdict

import numpy as np

from solwind.llm.phrase_mining import merge, mine_phrases, pack_ids, permute, read_filter, restore, unpack_ids, write_filter

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, least, share, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= share * often[part]}
        ranked = []
        for p in often.keys() - inside:
            score, k = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_phrases_equal_brute_force(docs):
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, share, top in ((10, 50, 2000), (2, 90, 50)):
        assert sorted(map(tuple, mine_phrases(docs, least, share, top).collect())) == brute_force(rows, least, share, top)
    assert mine_phrases(docs.limit(0)).count() == 0


def test_words_whose_hashes_collide_stay_apart(docs):
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert sorted(map(tuple, mine_phrases(docs, 5, 50, 100, hashed=40).collect())) == brute_force(rows, 5, 50, 100)


def test_phrases_on_odd_rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = [(r.lang, r.text) for r in table.select("lang", "text").collect()]
    assert sorted(map(tuple, mine_phrases(table).collect())) == brute_force(rows, 10, 50, 2000)


def test_filters_give_back_every_key_and_count():
    random = np.random.default_rng(5)
    ids = [random.integers(0, 1 << 42, 1000).astype(np.uint64) for _ in range(3)]
    high, low = permute(*pack_ids(*ids))
    assert all((a == b).all() for a, b in zip(unpack_ids(*restore(high, low)), ids))
    for bits, counts in ((0, np.arange(1, 1001)), (6, np.full(1000, 1 << 40))):
        part = high >> np.uint64(63 - bits) if bits else np.zeros(1000, np.uint64)
        at = np.flatnonzero(part == part[0])
        at = at[np.lexsort((low[at], high[at]))]
        counts = counts.astype(np.uint64)
        back = read_filter(int(part[0]), bits, write_filter(high[at], low[at], counts[at], bits))
        assert all((a == b).all() for a, b in zip(back, (high[at], low[at], counts[at])))


def test_merged_filters_add_up_equal_keys():
    random = np.random.default_rng(6)
    keys = random.integers(0, 5, (2, 400)).astype(np.uint64)  # few values, so that halves clash in every way
    high, low, counts = merge(*keys, np.ones(400, np.uint64))
    expected = Counter(zip(*keys.tolist()))
    assert dict(zip(zip(high.tolist(), low.tolist()), counts.tolist())) == expected
    assert sorted(zip(high.tolist(), low.tolist())) == list(zip(high.tolist(), low.tolist()))
    assert all(len(part) == 0 for part in merge(*np.zeros((3, 0), np.uint64)))

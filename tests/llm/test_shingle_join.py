import random
import re

import numpy as np

from jobtrail.llm.shingle_join import bitmap_widths, candidate_groups, largest_equal, parity_bitmaps, similar_groups, tile_keys
from tests.llm.conftest import words


def brute_force(rows, n, percent):
    """Components by comparing all pairs of the few rows of a test."""
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())
    least = {d: d for d in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {d: (len(sets[d]), least[d]) for d in sets}


def near_copies(rng):
    """Chains of texts that differ from the one before in a word or two, of many lengths."""
    rows = []
    for length in (3, 5, 9, 12, 20, 40, 90, 200, 400):
        text = words(rng, length).split(" ")
        for _ in range(8):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = words(rng, 1)
    return list(enumerate(rows))


def test_matches_comparison_of_all_pairs(spark, odd_documents):
    rows = near_copies(random.Random(5))
    for n, percent in ((4, 85), (5, 80)):
        found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), n, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, n, percent)
    found = similar_groups(odd_documents).collect()
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 5, 80)


def test_similar_sets_share_a_tile():
    rng = np.random.default_rng(1)
    for percent in (80, 85):
        for _ in range(3000):
            size = int(rng.integers(1, 60))
            pool = np.unique(rng.integers(0, 1 << 63, size + 8, dtype=np.uint64) * np.uint64(2))
            a, b = (np.sort(pool[rng.random(len(pool)) < 0.95]) for _ in range(2))
            if not len(a) or not len(b) or np.array_equal(a, b):
                continue
            common = len(np.intersect1d(a, b))
            if 100 * common >= percent * (len(a) + len(b) - common):
                keys, owner = tile_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), largest_equal(percent))
                assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_small_set_in_a_tile_does_not_join_large_ones():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 63, size, dtype=np.uint64) for size in (20, *range(900, 940))]
    sets.append(np.append(sets[-1][5:], rng.integers(0, 1 << 63, 6, dtype=np.uint64)))
    sizes = np.array([len(s) for s in sets])
    bitmaps = [parity_bitmaps(s, np.array([0, len(s)]), bitmap_widths(sizes[i:i + 1]))[0].tobytes() for i, s in enumerate(sets)]
    labels = candidate_groups(sizes, bitmaps, 80)
    assert labels[-1] == labels[-2]
    assert len(set(labels.tolist())) == len(sets) - 1


def test_empty_table(no_documents):
    assert similar_groups(no_documents).count() == 0

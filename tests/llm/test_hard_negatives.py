"""Hard negatives against brute force over all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobtrail.llm import hard_negatives as hn
from jobtrail.llm.hard_negatives import CoverTree, embedding_hard_negatives, hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string, part string"


def plain(rows, is_anchor, positives=5, negatives=5, low_percent=80):
    rows = [r[:3] for r in rows if None not in r[:3] and None not in r[2]]
    product = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for i, (anchor, label, vector) in enumerate(rows):
        if is_anchor(anchor):
            scored = sorted((-product(vector, v), other, lab) for j, (other, lab, v) in enumerate(rows) if j != i)
            for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
                near = [s for s in scored if s[2] != label and low_percent * top >= 100 * s[0] >= 100 * top]
                found += [(anchor, positive, r + 1, other, -top, -s) for r, (s, other, _) in enumerate(near[:negatives])]
    return sorted(found)


def clustered(rng, n, width=6):
    centres = [[rng.randint(-200, 200) for _ in range(width)] for _ in range(8)]
    return [(i, rng.randint(0, 3), [x + rng.randint(-20, 20) for x in rng.choice(centres)], "x", "y") for i in range(n)]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAST_ROWS_PER_PART", 100)
    rng = random.Random(1)
    rows = clustered(rng, 700)
    # A vector that many rows share, odd rows, repeated rows, and vectors of other lengths.
    rows += [(1000 + i, i % 3, [100] * 6, "x", "y") for i in range(300)]
    rows += [(None, 1, [1] * 6, "x", "y"), (2000, None, [1] * 6, "x", "y"), (2001, 1, None, "x", "y"), (2002, 1, [None] * 6, "x", "y"),
             (2010, 1, [300], "x", "y"), (2020, 2, [], "x", "y"), rows[10], rows[20]]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_tree_skips_what_is_out_of_reach():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (40, 16))
    vectors = (centres[rng.integers(0, 40, 20_000)] + rng.integers(-20, 20, (20_000, 16)))
    rows, labels = np.arange(len(vectors)), np.zeros(len(vectors), int)
    tree = CoverTree(vectors, rows, labels, rows)
    scored = 0

    class Counted(np.ndarray):
        def __getitem__(self, key):
            nonlocal scored
            part = super().__getitem__(key)
            scored += len(part)
            return part.view(np.ndarray)

    tree.vectors = tree.vectors.view(Counted)
    asked = vectors[:1]
    best, places = tree.search(asked, rows[:1], labels[:1], True, np.array([hn.NONE]), np.array([hn.LAST]), 5)
    products = vectors @ asked[0]
    assert best[0].tolist() == np.sort(products[1:])[::-1][:5].tolist() and (products[tree.ids[places[0]]] == best[0]).all()
    assert scored < len(vectors) / 4


def test_scores_beyond_floating_point():
    vectors = np.array([[2**30, 1], [2**30, 2], [2**30, 3], [2**30, 0]])
    rows, labels = np.arange(4), np.zeros(4, int)
    best, _ = CoverTree(vectors, rows, labels, rows).search(vectors[:1], rows[:1], labels[:1], True, np.array([hn.NONE]), np.array([hn.LAST]), 2)
    assert best.tolist() == [[2**60 + 3, 2**60 + 2]]


def test_query_over_embeddings(spark, scratch):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 9), [rng.uniform(-1, 1) for _ in range(5)]) for i in range(500)]
    # Odd rows.
    rows += [(700, 1, [float("nan")] * 5), (800, 1, [float("inf")] * 5), (900, 1, None), (901, 1, [None] * 5)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.float32(v).astype(float)).astype(int).tolist()) for i, label, v in rows[:500]]
    assert sorted(map(tuple, embedding_hard_negatives(spark, scratch).collect())) == plain(whole, lambda i: i % 100 == 0)


def test_empty_and_single_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, 1, [1, 2], "x", "y")], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0

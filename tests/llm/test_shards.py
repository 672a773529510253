import random
from functools import cache
from itertools import accumulate

from pyspark.sql import functions as F

from jobtrail.llm.shards import add_shards, assign_shards, even_cuts, smallest_capacity


def best_capacity(sizes, shards):
    """The smallest largest part of any cut of a short list."""
    @cache
    def best(start, left):
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:i]), best(i, left - 1)) for i in range(start, len(sizes) + 1))
    return best(0, shards)


def test_capacity_and_cuts_against_all_partitions():
    rng = random.Random(2)
    for _ in range(200):
        sizes = [rng.choice((1, 5, 9, 60)) for _ in range(rng.randint(1, 14))]
        shards, ends = rng.randint(1, 5), list(accumulate(sizes))
        capacity = smallest_capacity(ends, shards)
        assert capacity == best_capacity(tuple(sizes), shards)
        cuts = [0, *even_cuts(ends, capacity, shards), ends[-1]]
        assert len(cuts) == shards + 1 and all(0 <= b - a <= capacity for a, b in zip(cuts, cuts[1:]))


def test_shards_are_even_and_keep_copies_together(spark, odd_documents, no_documents):
    texts = [(i, f"text {i % 4000}") for i in range(6000)] + [(i, "the same") for i in range(6000, 7000)]
    placed = assign_shards(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), 8).cache()
    sizes = [r.s for r in placed.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(sizes) == 8 and sorted(sizes)[-2] - min(sizes) < 200 and max(sizes) == 16_000
    assert placed.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    slots = placed.groupBy("shard").agg(F.min("slot"), F.max("slot") + 1, F.countDistinct("slot"), F.count("*")).collect()
    assert all(r[1] == 0 and r[2] == r[3] == r[4] for r in slots)
    assert assign_shards(odd_documents).count() == odd_documents.count()
    assert add_shards(odd_documents).columns.count("shard") == 1
    assert assign_shards(no_documents).count() == 0

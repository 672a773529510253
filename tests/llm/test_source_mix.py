import pytest
from pyspark.sql import functions as F

from jobtrail.llm.source_mix import document_rates, mix_sources, weighted_targets


def test_targets_share_what_full_sources_cannot_take(spark):
    sources = spark.createDataFrame([("=a", "a", 100), ("=b", "b", 10), ("=c", "c", 500), ("-", None, 390)], "source_key string, source string, source_size long")
    found = {r.source: r.target for r in weighted_targets(sources).collect()}
    # b stops at 30; the other 970 go to a, c and the null source, which weigh 1, 3 and 1.
    assert found == pytest.approx({"a": 194, "b": 30, "c": 582, None: 194})


def test_each_source_meets_its_target(spark, odd_documents):
    mixed = mix_sources(odd_documents).withColumn("taken", F.col("copies") * F.col("size")).cache()
    assert mixed.count() == odd_documents.count()
    assert mixed.filter("copies > 3 OR copies < 0").count() == 0
    rows = mixed.groupBy("source_key").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.max("size").alias("longest")).collect()
    assert all(abs(r.taken - r.target) <= max(20, r.longest / 2) for r in rows)
    again = mix_sources(odd_documents.repartition(5))
    assert again.select("doc_id", "copies").exceptAll(mixed.select("doc_id", "copies")).count() == 0


def test_newton_steps_tilt_rates_by_size(spark):
    cells = spark.createDataFrame([("s", size, 100) for size in (10, 20, 40, 80)], "source_key string, size long, docs long")
    goal = spark.createDataFrame([("s", 15000.0, 300.0)], "source_key string, target double, target_docs double")
    rates = {r.size: r.rate for r in document_rates(cells, goal).collect()}
    assert sum(rates.values()) * 100 == pytest.approx(300, rel=1e-4)
    assert sum(size * rate for size, rate in rates.items()) * 100 == pytest.approx(15000, rel=1e-4)
    # As many words from more documents than usual for this source: shorter ones are preferred or not, evenly.
    odds = [rates[s] / (3 - rates[s]) for s in (10, 20, 40)]
    assert (odds[2] / odds[1]) == pytest.approx((odds[1] / odds[0]) ** 2, rel=1e-3)


def test_words_alone_tilt_rates_by_size(spark):
    cells = spark.createDataFrame([(s, size, 100) for s in ("grows", "shrinks") for size in (0, 10, 20, 40, 800)], "source_key string, size long, docs long")
    goals = {"grows": 150_000.0, "shrinks": 20_000.0}
    rates = {(r.source_key, r.size): r.rate for r in document_rates(cells, spark.createDataFrame(list(goals.items()), "source_key string, target double")).collect()}
    for source, goal in goals.items():
        assert sum(size * rate for (s, size), rate in rates.items() if s == source) * 100 == pytest.approx(goal, rel=1e-4)
        # Odds against the most copies change by the same factor with every word.
        odds = [rates[source, s] / (3 - rates[source, s]) for s in (10, 20, 40)]
        assert odds[2] / odds[1] == pytest.approx((odds[1] / odds[0]) ** 2, rel=1e-3)
    assert rates["grows", 10] < rates["grows", 800] and rates["shrinks", 10] > rates["shrinks", 800]


def test_empty_table(no_documents):
    assert mix_sources(no_documents).count() == 0

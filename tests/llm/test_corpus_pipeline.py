"""Stages of the corpus pipeline on small tables. All texts are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_passages, keep_known_languages, keep_one_of_each_group, run, weigh_sources
from jobtrail.llm.source_mix import mix_sources
from tests.llm.conftest import words

DOCUMENT = "doc_id long, text string, lang string, source string"


def test_documents_without_labels_stay(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in keep_known_languages(spark, unlabelled, "").select("doc_id").collect()}
    assert kept == {r.doc_id for r in odd_documents.select("doc_id").collect()} - {0, 1, 2, 10}


def test_repeated_and_null_ids(spark, scratch):
    rng = random.Random(4)
    texts = [words(rng, 40) for _ in range(6)]
    passage = words(rng, 12)
    # One document delivered four times, one id with two texts, and documents without an id, some of them copies.
    rows = [*[(1, texts[0])] * 4, (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4]), (None, texts[1]), (None, texts[3] + " end"),
            (2, "123"), (None, "?!"), (None, f"{texts[5]} {passage}"), (1, f"{passage} {texts[5]}")]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], DOCUMENT)
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for stage in (keep_known_languages, keep_one_of_each_group, drop_benchmark_passages):
        docs = stage(spark, docs, scratch)
    found = [(r.doc_id, r.text) for r in docs.collect()]
    assert len(found) == 5 and set(found) == {(1, texts[0]), (2, texts[1]), (2, texts[2]), (None, texts[3]), (None, texts[4])}


def test_source_mix_takes_as_many_copies_of_repeated_rows_as_planned(spark):
    rng = random.Random(6)
    rows = [(i % 4 or None, words(rng, 10), "en", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    planned = {r.source_key: r.n for r in mix_sources(docs).groupBy("source_key").agg(F.sum("copies").alias("n")).collect()}
    mixed = weigh_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {f"={r.source}": r["count"] for r in mixed.groupBy("source").count().collect()} == planned


def test_missing_languages_are_named(spark):
    # Two invented languages with different letters.
    rng = random.Random(7)
    rows = [(i, words(rng, 40, "abcdef" if i % 2 else "uvwxyz"), None if i % 5 == 0 else ("aa" if i % 2 else "uu"), "s") for i in range(200)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, DOCUMENT), "").collect()
    assert len(kept) == 200 and all(r.lang == ("aa" if r.doc_id % 2 else "uu") for r in kept)


def test_whole_pipeline(spark, scratch):
    rng = random.Random(8)
    passage = words(rng, 12)
    texts = [words(rng, 50) for _ in range(60)]
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate([*texts, *texts[:10], f"{words(rng, 20)} {passage}", "123 456", None])]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = run(spark, scratch).collect()
    # Sources weigh 1 and 2; each takes its share of 60 texts of equal length.
    taken = Counter(r.source for r in found)
    assert {r.doc_id for r in found} <= set(range(60)) and taken == {"a": 20, "b": 40}
    assert {"shard"} <= set(found[0].asDict()) and all(len({r.shard for r in found if r.text == t}) < 2 for t in texts)

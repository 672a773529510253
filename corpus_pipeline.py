"""Prepare a training corpus: from raw documents to shards, one stored table per stage.

Every stage takes the documents that the stage before it kept, whole, and returns those
that go on. The last one adds the shard. A ``doc_id`` may be null or occur in several rows,
so rows are told apart by a number, which they carry from the first stage to the source mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.language_id import UNKNOWN, identify_languages
from jobtrail.llm.phrase_index import find_test_passages
from jobtrail.llm.shards import add_shards
from jobtrail.llm.shingle_join import similar_groups
from jobtrail.llm.source_mix import mix_sources
from jobtrail.llm.tables import if_few, stored


ROW = "corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    # Stored, as Spark may number rows differently when it reads them again.
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col(ROW))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(if_few(stored(dropped.select(F.col("doc_id").alias(ROW)), "dropped")), ROW, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, which are in no language, and name the language of others where it is missing.

    Without any labels to learn from, texts with letters stay as they are.
    """
    labelled = docs.withColumn("doc_id", F.monotonically_increasing_id())
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = identify_languages(docs.withColumn("document", others), labelled, carried=("text", "document"))
    lang = F.coalesce("document.lang", F.when(F.col("language") != UNKNOWN, F.col("language")))
    columns = [lang.alias(c) if c == "lang" else F.col("text" if c == "text" else f"document.`{c}`") for c in docs.columns]
    return found.filter("lettered").select(*columns, F.monotonically_increasing_id().alias(ROW))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of it."""
    docs = _numbered(docs)
    # Groups are named by their smallest member: one with an id if there is any, then by id and row.
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(ROW).alias("row"))
    groups = similar_groups(docs.withColumn("doc_id", member))
    return _without(docs, groups.filter("component_id.row != doc_id.row").select(F.col("doc_id.row").alias("doc_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    docs = _numbered(docs)
    return _without(docs, find_test_passages(_by_row(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("n_hit > 0"))


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their share of the words."""
    docs = _numbered(docs)
    copies = stored(mix_sources(_by_row(docs)).filter("copies > 0").select(F.col("doc_id").alias(ROW), "copies"), "copies")
    # Copies of a row are rows of their own from here on, so the number goes.
    return (docs.join(if_few(copies), ROW).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select([c for c in docs.columns if c != ROW]))


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document; equal texts share one."""
    return add_shards(docs.drop(ROW))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", weigh_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the documents with their shard."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

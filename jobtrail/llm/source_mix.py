"""Mix sources to target weights by entropy balancing.

Every document gets an expected number of copies, its rate. Per source, the rates are
those that stay closest to one copy each (in bounded relative entropy) while the words
taken meet the target, and optionally the number of documents taken too. The convex dual of
that problem has one unknown per source and total; Newton steps over a histogram of document
sizes solve it for all sources at once. Rates are exponentially tilted by document size, and
lie between 0 and the largest number of copies allowed: a source that grows repeats its
longer documents more, and one that shrinks keeps its shorter ones. Rates are then rounded
to whole copies so that each source's total stays within about one document of its target.

Everything runs as DataFrame operations. A null text has no words; a document without
words is never taken; a null source is a source of its own. Repeated rows count as rows.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored

MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 40
TOLERANCE = 1e-9
ROUNDING_OFFSETS = 64
RANK_BLOCKS = 256


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def weighted_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                     max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_copies`` times its size.

    ``sources`` holds one row per source: ``source_key``, ``source`` and ``source_size``.
    Sources in code point order, null last, weigh ``weights`` in turn. What a full source
    cannot take goes to the others by weight: all targets then equal one level times the
    weight, or the source's limit. That level follows from sums over the sources ordered
    by how soon they fill up.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"))
    rows = rows.withColumn("room", F.col("source_size").cast("double") * max_copies)
    filling = W.orderBy(F.col("room") / F.col("weight"), "source_key")
    before, onward, everywhere = (filling.rowsBetween(W.unboundedPreceding, -1),
                                  filling.rowsBetween(0, W.unboundedFollowing), W.partitionBy(F.lit(0)))
    rows = rows.withColumn("level", (F.sum(F.col("source_size").cast("double")).over(everywhere)
                                     - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
                           / F.sum("weight").over(onward))
    # The first source that does not fill up at its own level fixes the level of all later ones.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("room"), F.struct(F.col("room") / F.col("weight"), "source_key", "level"))
                  ).over(everywhere)["level"]
    return (rows.withColumn("common", level)
            .withColumn("target", F.least("room", F.col("common") * F.col("weight")))
            .select("source_key", "source", "source_size", "target"))


def document_rates(cells: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """The rate of every (source, size) cell.

    ``cells`` holds ``source_key``, ``size`` and ``docs``; ``targets`` holds ``source_key``,
    ``target`` (words) and optionally ``target_docs`` (documents; by default their number follows
    from the words alone).
    """
    totals = cells.groupBy("source_key").agg(F.sum("docs").cast("double").alias("n"),
                                             F.sum(F.col("docs") * F.col("size")).cast("double").alias("words"))
    goals = totals.join(targets, "source_key")
    words_alone = "target_docs" not in targets.columns
    if words_alone:
        goals = goals.withColumn("target_docs", F.lit(0.0))
    # A source filled to the limit needs no solving; nor does one with nothing to take.
    goals = goals.withColumn("fixed", F.when(F.col("target") <= 0, F.lit(0.0)).when(
        F.col("target") >= F.col("words") * max_copies * (1 - TOLERANCE), F.lit(float(max_copies))))
    dual = stored(goals.select("source_key", "fixed", F.col("target_docs").alias("want_docs"),
                               (F.col("target") * F.col("n") / F.col("words")).alias("want_words"),
                               (F.col("words") / F.col("n")).alias("mean"), F.lit(0.0).alias("a"), F.lit(0.0).alias("b"),
                               F.when(F.col("fixed").isNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("miss")), "mix-dual")

    def rate(a: Column, b: Column, x: Column) -> Column:
        return max_copies / (1 + (max_copies - 1) * F.exp(-(a + b * x)))

    x = F.col("size") / F.col("mean")
    for _ in range(NEWTON_STEPS):
        if not dual.filter(F.col("miss") > TOLERANCE).limit(1).count():
            break
        r = rate(F.col("a"), F.col("b"), x)
        slope = r * (1 - r / max_copies) * F.col("docs")
        sums = (cells.join(dual.filter(F.col("fixed").isNull()).select("source_key", "mean", "a", "b"), "source_key")
                .groupBy("source_key")
                .agg(F.sum(r * F.col("docs")).alias("got_docs"), F.sum(r * F.col("docs") * x).alias("got_words"),
                     F.sum(slope).alias("h11"), F.sum(slope * x).alias("h12"), F.sum(slope * x * x).alias("h22")))
        step = dual.join(sums, "source_key", "left")
        # A small ridge keeps the two unknowns apart where all documents have one size.
        ridge = (F.col("h11") + F.col("h22")) * 1e-9 + 1e-12
        h11, h22, h12 = F.col("h11") + ridge, F.col("h22") + ridge, F.col("h12")
        g1, g2 = F.col("want_docs") - F.col("got_docs"), F.col("want_words") - F.col("got_words")
        if words_alone:
            g1, h12 = F.lit(0.0), F.lit(0.0)
        det = h11 * h22 - h12 * h12
        da, db = (g1 * h22 - g2 * h12) / det, (g2 * h11 - g1 * h12) / det
        # Long steps are shortened, which keeps the convex problem from overshooting.
        scale = F.least(F.lit(1.0), 2.0 / F.greatest(F.abs(da), F.abs(db), F.lit(1e-12)))
        dual = stored(step.select(
            "source_key", "fixed", "want_docs", "want_words", "mean",
            F.coalesce(F.col("a") + da * scale, "a").alias("a"), F.coalesce(F.col("b") + db * scale, "b").alias("b"),
            F.coalesce(F.greatest(F.abs(g1), F.abs(g2)) / F.col("want_words"), F.lit(0.0)).alias("miss")), "mix-dual")
    return (cells.join(dual.select("source_key", "mean", "a", "b", "fixed"), "source_key")
            .withColumn("rate", F.when(F.col("size") == 0, F.lit(0.0))
                        .otherwise(F.round(F.coalesce("fixed", rate(F.col("a"), F.col("b"), x)), 7)))
            .drop("mean", "a", "b", "fixed"))


def _rounded(rated: DataFrame, goals: DataFrame, max_copies: int) -> DataFrame:
    """Cut running totals of the rates, by size within a source, at whole numbers.

    Errors of neighbouring sizes then cancel. Of several starting points of the running
    total, the one whose words come nearest to ``goal`` is used.
    """
    so_far = W.partitionBy("source_key").orderBy("size").rowsBetween(W.unboundedPreceding, 0)
    mass = F.col("rate") * F.col("docs")
    rows = rated.withColumn("upto", F.sum(mass).over(so_far)).withColumn("since", F.col("upto") - mass)

    def copies(start: Column) -> Column:
        # A hair is added so that sums of decimal rates that mean a whole number count as one.
        cut = F.floor(F.col("upto") + start + 1e-6) - F.floor(F.col("since") + start + 1e-6)
        return F.greatest(F.lit(0), F.least(cut, F.col("docs") * max_copies)).cast("long")

    starts = [i / ROUNDING_OFFSETS for i in range(ROUNDING_OFFSETS)]
    tried = (rows.withColumn("start", F.explode(F.array(*map(F.lit, starts)))).groupBy("source_key", "start")
             .agg(F.sum(copies(F.col("start")) * F.col("size")).alias("words")).join(goals, "source_key"))
    nearest = tried.groupBy("source_key").agg(F.min(F.struct(F.abs(F.col("words") - F.col("goal")).alias("off"), "start"))["start"].alias("start"))
    return (rows.join(nearest, "source_key")
            .select("source_key", "size", "docs", copies(F.col("start")).alias("cell_copies")))


def whole_copies(rated: DataFrame, targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Round the rates of each (source, size) cell to a number of copies for the cell.

    Documents above their source's mean size are rounded first. The rates of the others
    are then scaled to what is left of the target, so that one very long document that
    is taken or not does not move the source's total.
    """
    means = rated.groupBy("source_key").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    rated = rated.join(means, "source_key")
    words = F.col("rate") * F.col("docs") * F.col("size")
    long, short = (rated.filter(keep).drop("mean") for keep in (F.col("size") > F.col("mean"), F.col("size") <= F.col("mean")))
    first = stored(_rounded(long, long.groupBy("source_key").agg(F.sum(words).alias("goal")), max_copies), "mix-long")
    taken = first.groupBy("source_key").agg(F.sum(F.col("cell_copies") * F.col("size")).alias("taken"))
    rest = (short.groupBy("source_key").agg(F.sum(words).alias("planned")).join(taken, "source_key", "left")
            .join(targets.select("source_key", "target"), "source_key")
            .withColumn("goal", F.greatest(F.lit(0.0), F.col("target") - F.coalesce("taken", F.lit(0)))))
    scaled = F.least(F.lit(float(max_copies)), F.round(F.col("rate") * F.coalesce(F.col("goal") / F.nullif(F.col("planned"), F.lit(0.0)), F.lit(0.0)), 7))
    short = short.join(rest.select("source_key", "goal", "planned"), "source_key").withColumn("rate", scaled).drop("goal", "planned")
    return first.unionByName(_rounded(short, rest.select("source_key", "goal"), max_copies))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of each document in a mix of the same total size with weighted sources.

    Returns ``doc_id``, ``source_key``, ``size``, ``source_size``, ``target`` and ``copies``.
    Which documents of equal size and source get the odd copy is decided by a hash of the
    id. Counting them goes in two steps, first in blocks, so that a group of equal sizes
    of any length is spread over many tasks.
    """
    facts = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size"))
                   .withColumn("source_key", _source_key(F.col("source")))
                   .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(RANK_BLOCKS)).cast("int")), "mix-sizes")
    blocks = facts.groupBy("source_key", "size", "block").agg(F.count(F.lit(1)).alias("rows"), F.first("source").alias("source"))
    cells = stored(blocks.groupBy("source_key", "size").agg(F.sum("rows").alias("docs"), F.first("source").alias("source")), "mix-cells")
    sources = cells.groupBy("source_key").agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = stored(weighted_targets(sources, weights, max_copies), "mix-targets")
    rated = document_rates(cells.drop("source"), targets.select("source_key", "target"), max_copies)
    cells = whole_copies(rated, targets, max_copies).join(targets.drop("source"), "source_key")
    # Blocks of a cell take the odd copies in turn, each as many as it has documents.
    earlier = W.partitionBy("source_key", "size").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    shares = (blocks.drop("source").withColumn("ahead", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .join(cells, ["source_key", "size"])
              .withColumn("base", F.floor(F.col("cell_copies") / F.col("docs")))
              .withColumn("odd", F.col("cell_copies") - F.col("base") * F.col("docs") - F.col("ahead"))
              .select("source_key", "size", "block", "source_size", "target", "base", "odd"))
    place = F.row_number().over(W.partitionBy("source_key", "size", "block").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return (facts.withColumn("place", place).join(shares, ["source_key", "size", "block"])
            .select("doc_id", "source_key", "size", "source_size", "target",
                    (F.col("base") + F.when(F.col("place") <= F.col("odd"), 1).otherwise(0)).cast("long").alias("copies")))


def source_mix(spark, location: str) -> DataFrame:
    """How many words of each document a mix with sources weighing 1, 2, 3 in turn takes."""
    mix = mix_sources(spark.read.parquet(f"{location}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")

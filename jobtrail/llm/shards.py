"""Cut documents into shards of nearly equal size without separating equal texts.

Equal texts form one group, and groups are ordered by a hash of the text. The smallest
capacity for which that order can be cut into the wanted number of shards is found by
binary search; each guess is checked by filling shards greedily. Group sizes never
travel to the driver as a whole: it holds sums over ranges of the hash, and asks for
finer sums only where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored

ROW_OVERHEAD = 8
FIRST_BITS = 14
MORE_BITS = 8
SLOT_BLOCKS = 256


@dataclass(frozen=True)
class Range:
    """Groups whose hash, shifted right by ``shift`` bits, is ``prefix``."""

    prefix: int
    shift: int
    groups: int
    size: int

    @property
    def last(self) -> int:
        return ((self.prefix + 1) << self.shift) - 1


def greedy_cuts(ends: list[int], capacity: int, shards: int, divisible: bool = False) -> list[int] | None:
    """Fill shards in order up to ``capacity``; the size before each cut, or None if too many.

    ``ends`` are running totals of the sizes. With ``divisible``, ranges may be cut
    anywhere, which gives a bound that no real cut can beat.
    """
    cuts, start = [], 0
    for _ in range(shards):
        if start + capacity >= ends[-1]:
            return cuts
        if divisible:
            start += capacity
        else:
            at = bisect_right(ends, start + capacity)
            if not at or ends[at - 1] <= start:
                return None
            start = ends[at - 1]
        cuts.append(start)
    return None


def smallest_capacity(ends: list[int], shards: int, divisible: bool = False) -> int:
    """The smallest capacity for which greedy filling needs no more than ``shards``."""
    low, high = max(0, -(-ends[-1] // shards) - 1), ends[-1]
    while high - low > 1:
        middle = (low + high) // 2
        if greedy_cuts(ends, middle, shards, divisible) is None:
            low = middle
        else:
            high = middle
    return high


def even_cuts(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts within ``capacity`` whose shards stay close to an even share of what is left."""
    total = ends[-1]
    # From the end: the earliest place for each cut that lets the shards after it hold the rest.
    least, place = [], total
    for _ in range(shards - 1):
        at = bisect_right(ends, place - capacity - 1)
        place = ends[at] if place > capacity else 0
        least.append(place)
    cuts, start = [], 0
    for left, floor in zip(range(shards, 1, -1), reversed(least)):
        want = start + (total - start) / left
        at = bisect_right(ends, want)
        below = max(start, ends[at - 1] if at else 0)
        above = ends[min(at, len(ends) - 1)]
        best = below if want - below <= above - want else above
        if best > start + capacity:
            best = below
        start = max(best, floor, start)
        cuts.append(start)
    return cuts


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """Largest hash of each shard but the last, for ``groups`` of (``key``, ``size``)."""
    def sums(rows: DataFrame, shift: int) -> list[Range]:
        prefix = F.shiftright("key", shift)
        return [Range(r.p, shift, r.n, r.s) for r in rows.groupBy(prefix.alias("p"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("s")).collect()]

    shift = 64 - FIRST_BITS
    ranges = sorted(sums(groups, shift), key=lambda r: r.last)
    if not ranges:
        return [0] * (shards - 1)
    while True:
        ends = list(accumulate(r.size for r in ranges))
        capacity, bound = smallest_capacity(ends, shards), smallest_capacity(ends, shards, divisible=True)
        cuts = even_cuts(ends, capacity, shards)
        wide = set()
        if bound < capacity:
            early = greedy_cuts(ends, capacity, shards) or []
            for k, cut in enumerate(early, 1):
                low, high = bisect_right(ends, min(cut, bound * k) - 1), bisect_right(ends, min(capacity * k, ends[-1] - 1))
                wide.update(range(low, high + 1))
        for cut, left in zip([0, *cuts], range(shards, 1, -1)):
            wide.add(bisect_right(ends, cut + (ends[-1] - cut) / left))
        wide = {i for i in wide if i < len(ranges) and ranges[i].groups > 1 and ranges[i].shift}
        if not wide:
            break
        # The widest ranges first; each question returns a bounded number of sums.
        top = max(ranges[i].shift for i in wide)
        asked = [ranges[i] for i in wide if ranges[i].shift == top]
        finer = max(0, top - MORE_BITS)
        inside = F.shiftright("key", top).isin([r.prefix for r in asked])
        gone = set(asked)
        ranges = sorted([r for r in ranges if r not in gone] + sums(groups.filter(inside), finer), key=lambda r: r.last)
    lasts = [r.last for r in ranges]
    return [lasts[bisect_right(ends, cut) - 1] if cut else -(1 << 63) for cut in cuts]


def _shard(alone: list[int], cuts: list[int], key: Column) -> Column:
    shard = F.lit(len(alone))
    for cut in cuts:
        shard = shard + (key > F.lit(cut)).cast("int")
    return F.coalesce(*[F.when(key == own, F.lit(i)) for i, own in enumerate(alone)], shard)


def _facts(documents: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return stored(documents.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-facts")


def _cuts(facts: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Groups that get a shard of their own, and the cuts between the other groups.

    A group above an even share of the total needs a shard for itself; there are fewer of
    them than shards.
    """
    groups = stored(facts.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone = [r.key for r in groups.filter(F.col("size") * shards > total).orderBy(F.desc("size"), "key").collect()]
    return alone, minimax_cuts(groups.filter(~F.col("key").isin(alone)) if alone else groups, shards - len(alone))


def add_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """``documents`` with a column ``shard``; one that they have already is replaced."""
    alone, cuts = _cuts(_facts(documents), shards)
    kept = [F.col(c) for c in documents.columns if c.lower() != "shard"]
    return documents.select(*kept, _shard(alone, cuts, F.xxhash64(F.col("text").cast("string"))).alias("shard"))


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Shard and place of every document.

    Returns ``doc_id``, ``size`` (bytes of the text plus a fixed overhead per row),
    ``text_crc32``, ``shard`` and ``slot``. Slots count from 0 without gaps in each shard.
    Null texts have no bytes and form one group. An empty table gives an empty result.
    """
    facts = _facts(documents)
    block = F.pmod(F.xxhash64("doc_id", "key"), F.lit(SLOT_BLOCKS)).cast("int")
    placed = facts.withColumn("shard", _shard(*_cuts(facts, shards), F.col("key"))).withColumn("block", block)
    ahead = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    # At most one row per shard and block, so it is small enough for every task.
    starts = (placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "block", F.coalesce(F.sum("rows").over(ahead), F.lit(0)).alias("first")))
    within = F.row_number().over(W.partitionBy("shard", "block").orderBy("key", "doc_id"))
    return (placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within") - 1).cast("long").alias("slot")))


def document_shards(spark, location: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    placed = assign_shards(spark.read.parquet(f"{location}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

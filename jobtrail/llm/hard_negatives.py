"""Mine hard negatives: rows of other labels that score nearly as high as an anchor's positives.

The score is the inner product. With one more component that brings all candidates to the
same length, a higher inner product means a smaller distance, so a cover tree applies. Every
node of the tree has a centre and a covering radius, which shrinks from level to level down to
small groups of rows. Radius and distance to the centre give bounds on the scores within a node. The search
takes the node with the highest bound first, for many anchors at once, and drops an anchor from
a node whose scores lie outside its window or below what it has found already. What is left in
the last nodes is scored exactly.

Candidates are dealt out evenly by row into parts of bounded size, each with a tree of its
own. The stated anchors visit every part, and the best rows of all parts are brought
together. One pass finds the positives of each anchor, a second one the negatives in the window
below each positive.

Rows with a null id, label or vector, or with a null component, take no part. Shorter vectors
count as padded with zeros. Repeated rows count as rows of their own. An empty table gives
an empty result. Vectors hold whole numbers, and scores must fit in 64 bits.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored

ROWS_PER_PART = 1 << 16
LEAST_ROWS_PER_PART = 1 << 12
ROWS_PER_LEAF = 64
RADIUS_STEP = 1.3
NONE = np.iinfo(np.int64).min
LAST = np.iinfo(np.int64).max


@dataclass
class Node:
    """Rows ``begin`` to ``end`` of a tree, all within ``radius`` of the centre."""

    begin: int
    end: int
    radius: float
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None  # of the children


class CoverTree:
    """A cover tree over whole-number vectors that finds those with the highest inner products."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.longest = float(norms.max(initial=0))
        # Sums of products are exact in floating point up to 2**53, and much faster.
        self.kind = np.float64 if self.longest < 2 ** 52 else np.int64
        raised = np.column_stack([vectors, np.sqrt(self.longest - norms)]).astype(np.float64)
        self.order = np.arange(len(vectors))
        self.root, centre = self._build(raised, 0, len(vectors))
        self.root_centre = vectors[centre:centre + 1].astype(np.float64)
        self.vectors, self.ids, self.labels, self.rows = (a[self.order] for a in (vectors.astype(self.kind), ids, labels, rows))

    def _build(self, points: np.ndarray, begin: int, end: int, centre: int | None = None) -> tuple[Node, int]:
        own = self.order[begin:end].copy()
        centre = own[0] if centre is None else centre
        nearest = np.sqrt(((points[own] - points[centre]) ** 2).sum(axis=1))
        node = Node(begin, end, float(nearest.max()))
        if len(own) <= ROWS_PER_LEAF or node.radius == 0:
            return node, centre
        # The farthest row becomes the next centre until all are within the smaller radius of one.
        # Rows that are all far apart would each need their own centre; they share a few instead.
        most = max(2, 2 * len(own) // ROWS_PER_LEAF)
        centres, of = [centre], np.zeros(len(own), int)
        while len(centres) < most and nearest.max() > node.radius / RADIUS_STEP:
            centres.append(own[nearest.argmax()])
            distance = np.sqrt(((points[own] - points[centres[-1]]) ** 2).sum(axis=1))
            closer = distance < nearest
            nearest[closer], of[closer] = distance[closer], len(centres) - 1
        self.order[begin:end] = own[np.argsort(of, kind="stable")]
        upto = begin + np.cumsum(np.bincount(of, minlength=len(centres)))
        node.children = [self._build(points, low, high, c)[0] for low, high, c in zip([begin, *upto[:-1].tolist()], upto.tolist(), centres)]
        node.centres = points[centres, :-1]
        return node, centre

    def _bounds(self, asked: np.ndarray, lengths: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest scores possible within nodes, for each asked vector."""
        both = lengths[:, None] + self.longest
        distance = np.sqrt(np.maximum(both - 2 * (asked @ centres.T), 0))
        slack = 1 + both * 1e-9
        return ((both - (distance + radii) ** 2) / 2 - slack, (both - np.maximum(distance - radii, 0) ** 2) / 2 + slack)

    def search(self, vectors: np.ndarray, rows: np.ndarray, labels: np.ndarray, same_label: bool, low: np.ndarray, high: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and places of the first ``k`` other rows for each asked row, with scores from ``low`` to ``high``.

        Only rows of the same label count, or only those of other labels. Missing ones have the score ``NONE``.
        """
        asked = vectors.astype(np.float64)
        exact, lengths = vectors.astype(self.kind), (asked ** 2).sum(axis=1)
        best, places, ids = np.full((len(asked), k), NONE), np.zeros((len(asked), k), int), np.full((len(asked), k), LAST)
        low_bound, high_bound = self._bounds(asked, lengths, self.root_centre, np.array([self.root.radius]))
        turn = count()
        waiting = [(0.0, next(turn), self.root, np.arange(len(asked)), low_bound[:, 0], high_bound[:, 0])]
        while waiting:
            _, _, node, who, lowest, highest = heapq.heappop(waiting)
            who = who[(highest >= np.maximum(low[who], best[who, -1])) & (lowest <= high[who])]
            if not len(who):
                continue
            if node.children:
                lowest, highest = self._bounds(asked[who], lengths[who], node.centres, np.array([c.radius for c in node.children]))
                for i, child in enumerate(node.children):
                    heapq.heappush(waiting, (-highest[:, i].max(), next(turn), child, who, lowest[:, i], highest[:, i]))
                continue
            for begin in range(node.begin, node.end, 4 * ROWS_PER_LEAF):
                some = slice(begin, min(begin + 4 * ROWS_PER_LEAF, node.end))
                scores = (exact[who] @ self.vectors[some].T).astype(np.int64)
                fits = ((labels[who, None] == self.labels[some]) == same_label) & (rows[who, None] != self.rows[some])
                fits &= (scores >= np.maximum(low[who], best[who, -1])[:, None]) & (scores <= high[who, None])
                hit = fits.any(axis=1)
                at, fits = who[hit], fits[hit]
                found = np.hstack([best[at], np.where(fits, scores[hit], NONE)])
                where = np.hstack([places[at], np.broadcast_to(np.arange(some.start, some.stop), fits.shape)])
                names = np.hstack([ids[at], np.where(fits, self.ids[some], LAST)])
                first = np.lexsort((where, names, ~found), axis=-1)[:, :k]
                best[at], places[at], ids[at] = (np.take_along_axis(a, first, axis=1) for a in (found, where, names))
        return best, places


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column, padded with zeros to ``width``."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _visit(width: int, k: int, low_percent: int) -> Callable:
    """For parts that come with their candidates first and anchors after them."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, tree = None, [], None
        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for begin, end in zip(edges[:-1], edges[1:]):
                if begin == end:
                    continue
                some = batch.slice(begin, end - begin)
                if part != keys[begin] // 2:
                    part, held, tree = keys[begin] // 2, [], None
                if not keys[begin] % 2:
                    held.append([_matrix(some.column("vector"), width), *(some.column(c).to_numpy() for c in ("vec_id", "label", "row"))])
                elif held or tree:
                    if tree is None:
                        tree, held = CoverTree(*map(np.concatenate, zip(*held))), []
                    yield _ask(tree, some, width, k, low_percent)
    return visit


def _ask(tree: CoverTree, anchors: pa.RecordBatch, width: int, k: int, low_percent: int) -> pa.RecordBatch:
    tops = anchors.column("tops")
    n = len(tops)
    # Without positives, the search is for these; otherwise for what is in the window below each of them.
    first_pass = tops.null_count == n
    each = np.ones(n, int) if first_pass else tops.value_lengths().to_numpy()
    owner = np.repeat(np.arange(n), each)
    window = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    high = np.full(n, LAST) if first_pass else tops.flatten().to_numpy()
    low = np.full(n, NONE) if first_pass else np.array([-(-top * low_percent // 100) for top in high.tolist()], np.int64)
    rows, labels = (anchors.column(c).to_numpy()[owner] for c in ("row", "label"))
    scores, places = tree.search(_matrix(anchors.column("vector"), width)[owner], rows, labels, first_pass, low, high, k)
    i, j = np.nonzero(scores != NONE)
    place = places[i, j]
    return pa.RecordBatch.from_arrays(
        [pa.array(a) for a in (rows[i], anchors.column("vec_id").to_numpy()[owner[i]], window[i], tree.rows[place], tree.ids[place], scores[i, j])],
        ["row", "anchor_id", "window", "found_row", "found_id", "score"])


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, up to ``negatives`` rows of other labels.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector`` (whole numbers); ``anchor`` tells which rows
    are anchors. Negatives score at most as high as the positive and at least ``low_percent``
    percent of it. Higher scores come first, then smaller ids.
    """
    whole = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    chosen = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                            F.coalesce(anchor, F.lit(False)).alias("asks")).filter(whole)
    rows = stored(chosen.withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-n // ROWS_PER_PART), min(cores, -(-n // LEAST_ROWS_PER_PART)))
    anchors = rows.filter("asks")
    columns = ["part", "asks", "row", "vec_id", "label", "vector", "tops"]

    def best(asked: DataFrame, k: int) -> DataFrame:
        dealt = rows.withColumn("part", F.pmod("row", F.lit(parts))).withColumn("asks", F.lit(False)).withColumn("tops", F.lit(None).cast("array<long>"))
        guests = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        found = (dealt.select(columns).unionByName(guests.select(columns)).repartition("part").sortWithinPartitions("part", "asks")
                 .mapInArrow(_visit(width, k, low_percent), "row long, anchor_id long, window long, found_row long, found_id long, score long"))
        order = W.partitionBy("row", "window").orderBy(F.desc("score"), "found_id", "found_row")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    matches = stored(best(anchors.withColumn("tops", F.lit(None).cast("array<long>")), positives).select(
        "row", (F.col("rank") - 1).cast("long").alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    tops = matches.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda p: p["positive_score"]).alias("tops"))
    return best(anchors.join(tops, "row"), negatives).join(matches, ["row", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, whose components are scaled to whole numbers.

    Every seventh row takes the next label, so that labels do not simply follow the vectors.
    """
    rows = spark.read.parquet(f"{location}/embeddings.parquet").filter(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)

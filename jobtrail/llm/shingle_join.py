"""Join texts whose sets of word n-grams are similar, by exact Jaccard similarity.

A document is the set of hashes of its n-grams. Comparing only promising pairs, and each
of them cheaply at first, goes in three steps:

1. **Tiles.** The range of hash values is halved again and again until few of a
   document's hashes are left in each part; such a part with its content is a tile. Two
   sets above the similarity threshold have a tile in common. (In at least one half of
   any part, the share of common values is no smaller than in the whole. Following those
   halves leads to a part with so few values that a single difference would put the share
   below the threshold, so it must be equal on both sides.) Documents with a common tile
   are compared; all others cannot be similar.
2. **Bit counts.** Within a tile, documents are ordered by size, and each is only compared
   within the band of sizes that the threshold allows. Every document has a bitmap with
   the parity of how many of its hashes fall on each bit. The number of bits that differ
   is a lower bound on the number of values that differ, hence an upper bound on the overlap.
3. **Exact intersection** of the sorted arrays, for what is left.

Texts with equal sets are compared as one, so exact copies cost nothing. Where a tile holds
many similar texts, only links that join separate groups are kept, never all pairs.
A task holds the distinct texts of one tile, and then of one group that bit counts left
together, at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.components import connected_components
from jobtrail.llm.tables import hand_over_few_texts, if_few, stored
from jobtrail.llm.text_blocks import NOT_BLANK, TextBlock, find_words, hash_spans, hash_windows, lower_case, scramble, text_blocks


def shingle_sets(block: TextBlock, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-gram hashes of every text, end to end, and where each set starts.

    A text with fewer words than an n-gram has its whole word sequence as the only member.
    """
    data = lower_case(block.data)
    words = find_words(block, NOT_BLANK)
    hashes = hash_spans(data, words.begin, words.end)
    counts, first = words.counts, words.bounds[:-1]
    sizes = np.where(counts >= words_each, counts - words_each + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(block.rows), sizes)
    values = np.zeros(bounds[-1], np.uint64)
    full = counts[owner] >= words_each
    at = np.arange(bounds[-1]) - bounds[owner] + first[owner]
    values[full] = hash_windows(hashes, words_each)[at[full]]
    for short in range(1, words_each):
        few = counts[owner] == short
        if few.any():
            values[few] = hash_windows(hashes, short)[at[few]]
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per set; equal sets have equal numbers."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(scramble(values), dtype=np.uint64)])
    return scramble(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def largest_equal(percent: int) -> int:
    """Up to how many values two sets can have in total if a single difference makes them too unlike."""
    return 99 // (100 - percent)


def tile_keys(values: np.ndarray, bounds: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Content hashes of all tiles, and the text each belongs to.

    A part of the hash range is a tile if it holds at most ``limit`` values while the part
    that it is a half of holds at least that many.
    """
    total = np.concatenate([[np.uint64(0)], np.cumsum(scramble(values), dtype=np.uint64)])
    begin, end = bounds[:-1], bounds[1:]
    owner = np.flatnonzero(end - begin >= limit)
    begin, end = begin[owner], end[owner]
    fresh = np.ones(len(owner), bool)
    keys, owners, bit = [], [], 63
    while len(owner):
        size = end - begin
        tile = fresh & (size <= limit)
        keys.append(scramble(total[end[tile]] - total[begin[tile]] + size[tile].astype(np.uint64)))
        owners.append(owner[tile])
        deeper = size >= limit
        begin, end, owner, size = begin[deeper], end[deeper], owner[deeper], size[deeper]
        if bit < 0:
            break
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        middle = end - (ones[end] - ones[begin])
        begin, end = np.concatenate([begin, middle]), np.concatenate([middle, end])
        owner, above = np.concatenate([owner, owner]), np.concatenate([size, size])
        some = end > begin
        # A half with all values of a tile is that tile again.
        begin, end, owner, fresh = begin[some], end[some], owner[some], ((end - begin < limit) | (above > limit))[some]
        bit -= 1
    return np.concatenate(keys or [np.zeros(0, np.uint64)]), np.concatenate(owners or [np.zeros(0, int)])


def bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    """Bits for sets of the given sizes: a power of two from twice the size, 64 at least."""
    return 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes, 1) * 2))).astype(np.int64)


def parity_bitmaps(values: np.ndarray, bounds: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, whether an odd number of values falls on each of its bits; packed end to end."""
    starts = np.concatenate([[0], np.cumsum(widths)])
    sizes = np.diff(bounds)
    slots = np.repeat(starts[:-1], sizes) + (values & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=starts[-1]) & 1).astype(np.uint8)), starts // 8


def _fold(bitmap: np.ndarray, words: int) -> np.ndarray:
    while len(bitmap) > words:
        half = len(bitmap) // 2
        bitmap = bitmap[:half] ^ bitmap[half:]
    return bitmap


def possible_links(sizes: np.ndarray, bitmaps: np.ndarray, size: int, bitmap: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar enough to one that is no smaller than any of them; ``sizes`` ascend."""
    low = int(np.searchsorted(sizes, -(-size * percent // 100)))
    both = sizes[low:] + size
    differ = np.bitwise_count(bitmaps[low:] ^ bitmap).sum(axis=1, dtype=np.int64)
    return low + np.flatnonzero((both - differ) * (100 + percent) >= 2 * percent * both)


def _join_labels(labels: np.ndarray, i: int, others: np.ndarray) -> None:
    groups = np.unique(np.append(labels[others], labels[i]))
    if len(groups) > 1:
        labels[np.isin(labels, groups)] = groups[0]


def candidate_groups(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """A label per set: sets with different labels cannot be linked within this tile.

    Sizes ascend. Each set is compared at the widths of those in its band of sizes, never at
    that of the tile's smallest: on so few bits, large sets that share nothing look alike.
    """
    arrays = [np.frombuffer(b, np.uint64) for b in bitmaps]
    runs = _runs(np.array([len(a) for a in arrays])).tolist()
    tables = [(low, np.stack(arrays[low:high])) for low, high in zip(runs[:-1], runs[1:])]
    labels = np.arange(len(sizes))
    for own, (begin, table) in enumerate(tables):
        for i in range(begin, begin + len(table)):
            for low, other in reversed(tables[:own + 1]):
                high = min(i, low + len(other))
                if high > low and 100 * sizes[high - 1] < percent * sizes[i]:
                    break
                near = low + possible_links(sizes[low:high], other[:high - low], sizes[i], _fold(arrays[i], other.shape[1]), percent)
                if len(near):
                    _join_labels(labels, i, near)
    return labels


def exact_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among sets in order of size: a spanning forest."""
    sizes = np.array([len(s) for s in sets])
    width = bitmap_widths(sizes[-1:])
    # One set at a time: counting the values on each bit takes far more room than the bits.
    table = np.stack([parity_bitmaps(own, np.array([0, len(own)]), width)[0].view(np.uint64) for own in sets])
    labels, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        near = possible_links(sizes[:i], table[:i], sizes[i], table[i], percent)
        near = near[np.argsort(np.bitwise_count(table[near] ^ table[i]).sum(axis=1), kind="stable")]
        while len(near):
            j, near = near[0], near[1:]
            places = np.minimum(np.searchsorted(sets[j], sets[i]), sizes[j] - 1)
            common = int((sets[j][places] == sets[i]).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((i, int(j)))
                _join_labels(labels, i, np.array([j]))
                near = near[labels[near] != labels[i]]
    return links


def _by_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches that are ordered by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(key)[0].as_py() != keys[0]):
            if last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            else:
                yield pa.Table.from_batches(held)
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _runs(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _scan(words_each: int, limit: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sets met before in this task are only named, so that copies are not compared again.
        known: set[int] = set()
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(block, words_each)
                sizes = np.diff(bounds)
                nodes = _set_names(values, bounds)
                bitmaps, at = parity_bitmaps(values, bounds, bitmap_widths(sizes))
                raw = bitmaps.tobytes()
                keys, owners = tile_keys(values, bounds, limit)
                order = np.argsort(owners, kind="stable")
                keys, cut = keys[order].view(np.int64), np.searchsorted(owners[order], np.arange(block.rows + 1))
                maps, tiles = [], []
                for i, node in enumerate(nodes.tolist()):
                    new = node not in known and cut[i + 1] > cut[i]
                    known.add(node)
                    maps.append(raw[at[i]:at[i + 1]] if new else None)
                    tiles.append(keys[cut[i]:cut[i + 1]] if new else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(block.first, block.rows), pa.array(sizes, pa.int64()), pa.array(nodes),
                     pa.array(maps, pa.binary()), pa.array(tiles, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bitmap", "tiles"])
    return scan


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of tiles with more than one set, named by their members: equal groups fall together."""
    for table in _by_group(batches, "tile"):
        tile, node = (table.column(c).to_numpy() for c in ("tile", "node"))
        new = np.ones(len(tile), bool)
        new[1:] = (tile[1:] != tile[:-1]) | (node[1:] != node[:-1])
        tile, node = tile[new], node[new]
        runs = _runs(tile)
        sizes = np.diff(runs)
        names = scramble(np.add.reduceat(scramble(node.view(np.uint64)), runs[:-1])).view(np.int64)
        kept = np.repeat(sizes > 1, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(names, sizes)[kept]), pa.array(node[kept])], ["tile", "node"])


def _by_bitmap(percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, "tile"):
            tile, node, sizes = (table.column(c).to_numpy() for c in ("tile", "node", "n_shingles"))
            bitmaps, a, b = table.column("bitmap").to_pylist(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            runs = _runs(tile).tolist()
            for low, high in zip(runs[:-1], runs[1:]):
                labels = candidate_groups(sizes[low:high], bitmaps[low:high], percent)
                joined = np.flatnonzero(labels != np.arange(high - low))
                if len(joined):
                    a.append(node[low + labels[joined]])
                    b.append(node[low + joined])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])
    return compare


def _hash_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The 64-bit values of each binary value, without copying them."""
    whole = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks().cast(pa.large_binary())
    wide = pa.types.is_large_binary(whole.type)
    offsets = np.frombuffer(whole.buffers()[1], np.int64 if wide else np.int32)[whole.offset:whole.offset + len(whole) + 1] // 8
    raw = whole.buffers()[2]
    values = np.frombuffer(raw, np.uint64, raw.size // 8)
    return [values[low:high] for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def _by_intersection(percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_group(batches, "tile"):
            tile, node = (table.column(c).to_numpy() for c in ("tile", "node"))
            sets, a, b = _hash_arrays(table.column("shingles")), [], []
            runs = _runs(tile).tolist()
            for low, high in zip(runs[:-1], runs[1:]):
                for i, j in exact_links(sets[low:high], percent):
                    a.append(node[low + i])
                    b.append(node[low + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return compare


def _sets_of(words_each: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                values, bounds = shingle_sets(block, words_each)
                found = [values[low:high].tobytes() for low, high in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("root").slice(block.first, block.rows), pa.array(_set_names(values, bounds)),
                     pa.array(np.diff(bounds), pa.int64()), pa.array(found, pa.binary())], ["tile", "node", "size", "shingles"])
    return sets


def similar_groups(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the sizes of intersection and union of their n-gram sets
    stand at ``percent`` to 100 at least. ``component_id`` is the smallest ``doc_id`` that
    can be reached by links. A text that is null or has no words is linked with nothing.
    Rows with the same ``doc_id`` should have the same text.
    """
    hand_over_few_texts(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    scanned = texts.mapInArrow(_scan(words_each, largest_equal(percent)),
                               f"doc_id {id_type}, n_shingles long, node long, bitmap binary, tiles array<long>")
    facts = stored(scanned.drop("tiles"), "shingle-facts")
    # Documents with a common tile. One name stands for all tiles with the same documents.
    # Tiles are as large as the texts, so they are found again here instead of being stored.
    tiles = scanned.filter("tiles IS NOT NULL").select(F.explode("tiles").alias("tile"), "node")
    shared = (tiles.repartition("tile").sortWithinPartitions("tile", "node")
              .mapInArrow(_shared, "tile long, node long").distinct())
    shared = stored(shared, "shared-tiles")
    known = facts.filter("bitmap IS NOT NULL").select("node", "doc_id", "n_shingles", "bitmap").dropDuplicates(["node"])
    likely = connected_components(shared.join(known.drop("doc_id"), "node").repartition("tile").sortWithinPartitions("tile", "n_shingles", "node")
                                  .mapInArrow(_by_bitmap(percent), "a long, b long"))
    # What bit counts do not keep apart is compared exactly, each text once. Only these texts are read again.
    wanted = stored(known.select("node", "doc_id").join(likely, "node").select("root", "doc_id"), "likely-links")
    links = (texts.join(if_few(wanted), "doc_id").mapInArrow(_sets_of(words_each), "tile long, node long, size long, shingles binary")
             .repartition("tile").sortWithinPartitions("tile", "size", "node")
             .mapInArrow(_by_intersection(percent), "a long, b long"))
    roots = connected_components(links)
    placed = facts.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return placed.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_groups(spark, location: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return similar_groups(spark.read.parquet(f"{location}/documents.parquet"), words_each=4, percent=85)

"""Find passages of test sets in training texts with a positional inverted index.

The index is cut by document: each row holds some documents and, for each of their terms,
the ordered positions where it stands. A phrase is found by intersecting the position
lists of its terms, moved back by their places in the phrase, beginning with the rarest.
A phrase is ten terms in a row, or a whole test item with fewer. With a tolerance, terms
may also stand that many places away from where they should: a proximity match.

Null and empty texts have no terms and match nothing. Items without terms are ignored.
Passages of an item without an id count as hit words, but no match can name the item. An
item id that occurs with several texts matches by any of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored
from jobtrail.llm.text_blocks import TERM, find_words, hash_spans, lower_case, text_blocks

PHRASE = 10
SHARD_BYTES = 2 << 20
TEST_BLOCK_TERMS = 1 << 20

INDEX_COLUMNS = "starts array<int>, terms array<long>, lists array<int>, positions array<int>"
HITS = "array<struct<item:string,start:int,near:boolean>>"


@dataclass
class TestPhrases:
    """Phrases of a bounded block of test items; ``terms`` has one row per phrase, -1 beyond its end."""

    vocabulary: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    items: list[str | None]


def _test_blocks(tests: DataFrame) -> Iterator[tuple[list[str | None], list[np.ndarray]]]:
    items, texts, size = [], [], 0
    for row in tests.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        for block in text_blocks(pa.array([row[1]], pa.string())):
            data = lower_case(block.data)
            words = find_words(block, TERM)
            if len(words.begin):
                items.append(row[0])
                texts.append(hash_spans(data, words.begin, words.end).view(np.int64))
                size += len(words.begin)
        if size >= TEST_BLOCK_TERMS:
            yield items, texts
            items, texts, size = [], [], 0
    if items:
        yield items, texts


def test_phrases(tests: DataFrame, length: int = PHRASE) -> list[TestPhrases]:
    """All phrases of the test items, in blocks of about a million terms.

    All blocks are held by Spark's driver and by every task that searches for them.
    """
    blocks = []
    for items, texts in _test_blocks(tests):
        vocabulary = np.unique(np.concatenate(texts))
        rows, owners = {}, []
        for item, terms in zip(items, texts):
            numbers = np.searchsorted(vocabulary, terms)
            for i in range(max(1, len(numbers) - length + 1)):
                phrase = tuple(numbers[i:i + length].tolist())
                rows.setdefault((item, phrase), None)
        matrix = np.full((len(rows), length), -1, np.int64)
        for i, (item, phrase) in enumerate(rows):
            matrix[i, :len(phrase)] = phrase
            owners.append(item)
        blocks.append(TestPhrases(vocabulary, matrix, (matrix >= 0).sum(axis=1), owners))
    return blocks


def build_index(documents: DataFrame, terms: list[np.ndarray] | None = None) -> DataFrame:
    """The positional index of all documents, about two megabytes of text to a row.

    Each row holds ``doc_ids``, where each document's positions start, the sorted hashed
    terms, where each term's list starts, and the lists. Documents are one position apart,
    so no phrase runs from one into the next. ``terms`` (sorted hashes) limits the lists
    that are stored to terms that will be asked for; word counts cover all terms.
    """
    sc = documents.sparkSession.sparkContext
    wanted = None if terms is None else sc.broadcast(np.unique(np.concatenate([np.zeros(0, np.int64), *terms])))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), SHARD_BYTES):
                words = find_words(block, TERM)
                hashes = hash_spans(lower_case(block.data), words.begin, words.end).view(np.int64)
                place = np.arange(len(hashes), dtype=np.int32) + words.owner.astype(np.int32)
                if wanted is not None:
                    at = np.minimum(np.searchsorted(wanted.value, hashes), max(0, len(wanted.value) - 1))
                    kept = wanted.value[at] == hashes if len(wanted.value) else np.zeros(len(hashes), bool)
                    hashes, place = hashes[kept], place[kept]
                order = np.argsort(hashes, kind="stable")
                found, first = np.unique(hashes[order], return_index=True)
                row = {"starts": words.bounds + np.arange(block.rows + 1), "terms": found,
                       "lists": np.append(first, len(hashes)), "positions": place[order]}
                kinds = {"starts": pa.int32(), "terms": pa.int64(), "lists": pa.int32(), "positions": pa.int32()}
                columns = {k: pa.ListArray.from_arrays([0, len(v)], pa.array(v, kinds[k])) for k, v in row.items()}
                ids = batch.column("doc_id").slice(block.first, block.rows)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(ids)], ids), *columns.values()], ["doc_ids", *columns])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(index, f"doc_ids array<{id_type}>, {INDEX_COLUMNS}"))


def phrase_places(lists: list[np.ndarray], tolerance: int = 0) -> np.ndarray:
    """Where phrases begin, from the ordered position list of each of their terms."""
    order = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    found = lists[order[0]] - order[0]
    for i in order[1:]:
        if not len(found):
            break
        # The first position at or after the earliest place allowed tells whether one is near enough.
        at = np.searchsorted(lists[i], found + i - tolerance)
        near = lists[i][np.minimum(at, len(lists[i]) - 1)]
        found = found[(at < len(lists[i])) & (near <= found + i + tolerance)]
    return found


def search_index(index: DataFrame, phrases: list[TestPhrases], tolerance: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` and its ``matches``.

    A match names the test item and the document word where the phrase begins; with a
    tolerance, phrases that only match by proximity are listed as ``near`` and hit no words.
    """
    sc = index.sparkSession.sparkContext
    shared = [sc.broadcast(p) for p in phrases]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                starts, terms, lists, positions = (batch.column(c)[row].values.to_numpy() for c in ("starts", "terms", "lists", "positions"))
                ids = batch.column("doc_ids")[row].values
                cover, matches = np.zeros(starts[-1] + 1, np.int32), [[] for _ in ids]
                for block in shared:
                    tests = block.value
                    at = np.searchsorted(terms, tests.vocabulary)
                    here = at < len(terms)
                    here[here] = terms[at[here]] == tests.vocabulary[here]
                    # A phrase is only looked for where all of its terms occur.
                    full = np.flatnonzero((np.append(here, True)[tests.terms]).all(axis=1))
                    for p in full:
                        size = tests.sizes[p]
                        own = [positions[lists[a]:lists[a + 1]] for a in at[tests.terms[p, :size]]]
                        exact = phrase_places(own)
                        cover[exact] += 1
                        np.add.at(cover, exact + size, -1)
                        if tests.items[p] is None:
                            continue
                        loose = np.setdiff1d(phrase_places(own, tolerance), exact) if tolerance else exact[:0]
                        for places, near in ((exact, False), (loose, True)):
                            owner = np.searchsorted(starts, np.maximum(places, 0), side="right") - 1
                            for doc, place in zip(owner.tolist(), places.tolist()):
                                matches[doc].append({"item": tests.items[p], "start": place - int(starts[doc]), "near": near})
                hit = np.concatenate([[0], np.cumsum(np.cumsum(cover) > 0)])
                kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("near", pa.bool_())]))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(starts) - 1, pa.int64()), pa.array(hit[starts[1:]] - hit[starts[:-1]], pa.int64()), pa.array(matches, kind)],
                    ["doc_id", "n_words", "n_hit", "matches"])

    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(search, f"doc_id {id_type}, n_words long, n_hit long, matches {HITS}")


def find_test_passages(documents: DataFrame, tests: DataFrame, length: int = PHRASE, tolerance: int = 0) -> DataFrame:
    """Index ``documents`` for the terms of ``tests`` and search it for all their phrases."""
    phrases = test_phrases(tests, length)
    index = stored(build_index(documents, [p.vocabulary for p in phrases]), "phrase-index")
    return search_index(index, phrases, tolerance)


def contaminated_documents(spark, location: str) -> DataFrame:
    """Per document, how many of its words belong to benchmark passages, and of which items.

    ``n_near`` counts passages that only occur with their words up to one place off.
    """
    found = find_test_passages(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/benchmark.parquet"), tolerance=1)
    items = F.array_sort(F.array_distinct(F.transform(F.filter("matches", lambda m: ~m["near"]), lambda m: m["item"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size(F.filter("matches", lambda m: m["near"])).cast("long").alias("n_near"))

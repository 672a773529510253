"""Find phrases whose words occur together more often than their parts would by chance.

Counting. Only phrases that occur often matter, and all parts of a frequent phrase are
frequent. A first pass over the texts counts hashes of words and of word pairs. The frequent
ones set bits in a filter of fixed size, which every task gets. A second pass counts the
phrases that pass the filter, by their words. The filter never holds back a frequent phrase;
where hashes share a bit, a phrase is only counted in vain.

Scoring. The counts are laid out as two sorted streams, one by first and one by last words.
In the first, a phrase follows directly after its beginnings and comes before its
extensions to the right; in the second, the same holds for its endings and its extensions to
the left. So one pass over each stream finds the counts of all parts and of the longer
phrases, holding no more than one phrase of each length. A merge join brings both streams together.
Phrases with a common first word go to several tasks by their second word.

Letter case of A-Z is ignored. A null text is empty, a null language counts as ``und``, and
repeated rows count as rows. A table without words gives an empty result. Only ``text`` and
``lang`` are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from jobtrail.llm.tables import hand_over_few_texts, stored
from jobtrail.llm.text_blocks import TextBlock, byte_class, find_words, hash_spans, hash_windows, lower_case, scramble, text_blocks

LONGEST = 5
LEAST_COUNT = 100
FILTER_BITS = 1 << 26
FIRST_WORD_PARTS = 16
BLOCK_BYTES = 2 << 20

_BREAK = byte_class((0x0A, 0x0D)) | np.isin(np.arange(256), list(b".,;:!?"))
_INSIDE = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))


@dataclass
class CodedWords:
    """The words of a block in order, as numbers."""

    names: pa.Array
    langs: pa.Array
    word: np.ndarray
    lang: np.ndarray
    goes_on: np.ndarray  # whether the next word belongs to the same piece of text
    keys: np.ndarray
    pair_keys: np.ndarray


def _hashes(names: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(names.buffers()[1], np.int64)[names.offset:names.offset + len(names) + 1]
    raw = names.buffers()[2]
    return hash_spans(np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8), offsets[:-1], offsets[1:])


def code_words(block: TextBlock, langs: pa.Array) -> CodedWords:
    """Number the words of a block; ``langs`` holds the language of each text."""
    data = lower_case(block.data)
    words = find_words(block, _INSIDE)
    offsets = np.concatenate([[0], np.cumsum(words.end - words.begin)])
    coded = pa.LargeStringArray.from_buffers(len(words.begin), pa.py_buffer(offsets), pa.py_buffer(data[_INSIDE[data]])).dictionary_encode()
    spoken = langs.cast(pa.large_string()).fill_null("und").dictionary_encode()
    word, owner = coded.indices.to_numpy(), words.owner
    lang = spoken.indices.to_numpy()[owner]
    piece = np.cumsum(_BREAK[data])[words.begin]
    keys = scramble(_hashes(coded.dictionary)[word] + _hashes(spoken.dictionary)[lang])
    return CodedWords(coded.dictionary, spoken.dictionary, word, lang, (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]), keys, hash_windows(keys, 2))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[CodedWords]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), BLOCK_BYTES):
            coded = code_words(block, batch.column("lang").slice(block.first, block.rows))
            if len(coded.word):
                yield coded


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for coded in _blocks(batches):
        keys, n = np.unique(np.concatenate([coded.keys, coded.pair_keys[coded.goes_on]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def frequent_keys(texts: DataFrame, least: int, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter with a bit for each word and word pair that occurs ``least`` times or more."""
    counts = texts.mapInArrow(_count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    slot = F.pmod("key", F.lit(bits))
    # At most one row for 32 bits of the filter reaches the driver.
    cells = counts.groupBy((F.shiftright(slot, 5)).cast("int").alias("cell")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return table


def _passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys & np.uint64(32 * len(table) - 1)
    return (table[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)


def _count_phrases(table, longest: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for coded in _blocks(batches):
            spoken, n = np.unique(coded.lang, return_counts=True)
            langs, phrases, counts = [spoken], [""] * len(spoken), [n]
            own = coded.word.astype(np.int64) * len(coded.langs) + coded.lang
            linked = _passes(table.value, coded.pair_keys) & coded.goes_on
            names = coded.names.to_numpy(zero_copy_only=False)
            at = np.flatnonzero(_passes(table.value, coded.keys))
            code = own[at]
            for length in range(1, longest + 1):
                if length > 1:
                    # Phrases grow by a word where the pair at their end may be frequent.
                    longer = at + length - 2 < len(linked)
                    longer[longer] = linked[at[longer] + length - 2]
                    at, code = at[longer], rank[longer] * (own.max() + 1) + own[at[longer] + length - 1]
                _, first, rank, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
                where = at[first]
                langs.append(coded.lang[where])
                phrases += map(" ".join, zip(*(names[coded.word[where + i]] for i in range(length))))
                counts.append(n)
            yield pa.RecordBatch.from_arrays([coded.langs.take(pa.array(np.concatenate(langs))).cast(pa.string()), pa.array(phrases, pa.string()),
                                              pa.array(np.concatenate(counts))], ["lang", "phrase", "n"])
    return count


def count_phrases(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``phrase`` and ``n``, how often it occurs, for phrases that occur ``least`` times.

    The words of a phrase are joined by a space. The empty phrase counts all words of the language.
    """
    spark = documents.sparkSession
    hand_over_few_texts(spark)
    texts = documents.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    table = spark.sparkContext.broadcast(frequent_keys(texts, least, filter_bits))
    return (texts.mapInArrow(_count_phrases(table, longest), "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == "")))


@dataclass
class OpenPhrase:
    """A phrase of which longer ones may follow in the stream."""

    lang: str
    words: list[str]
    parts: list[int]  # how often each of its beginnings occurs, up to the phrase itself
    longer: int = 0  # how often its most frequent extension by a word occurs

    def begins(self, lang: str, words: list[str]) -> bool:
        return self.lang == lang and len(self.words) < len(words) and words[:len(self.words)] == self.words


def _phrase_rows(phrases: list[OpenPhrase]) -> pa.RecordBatch:
    phrases = [p for p in phrases if len(p.words) > 1]
    return pa.RecordBatch.from_arrays(
        [pa.array([p.lang for p in phrases], pa.string()), pa.array([p.words for p in phrases], pa.list_(pa.string())),
         pa.array([p.parts for p in phrases], pa.list_(pa.int64())), pa.array([p.longer for p in phrases], pa.int64())],
        ["lang", "words", "parts", "longer"])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each phrase of a sorted stream the counts of its beginnings and of its extensions."""
    above: list[OpenPhrase] = []
    for batch in batches:
        done = []
        for lang, words, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "words", "n"))):
            while above and not above[-1].begins(lang, words):
                done.append(above.pop())
            if above:
                above[-1].longer = max(above[-1].longer, n)
            above.append(OpenPhrase(lang, words, [*(above[-1].parts if above else []), n]))
        yield _phrase_rows(done)
    yield _phrase_rows(above)


def _stream(counts: DataFrame, words: Column, parts: str, longer: str) -> DataFrame:
    """One pass over all phrases in the order of ``words``; single words go along with all that begin with them."""
    rows = counts.select("lang", words.alias("words"), "n")
    part = F.pmod(F.xxhash64(F.get("words", F.lit(1))), F.lit(FIRST_WORD_PARTS)).cast("int")
    every = F.sequence(F.lit(0), F.lit(FIRST_WORD_PARTS - 1))
    return (rows.withColumn("part", F.explode(F.when(F.size("words") == 1, every).otherwise(F.array(part))))
            .repartition("lang", F.get("words", F.lit(0)), "part").sortWithinPartitions("lang", "words")
            .mapInArrow(_follow, "lang string, words array<string>, parts array<long>, longer long")
            .select("lang", "words", F.col("parts").alias(parts), F.col("longer").alias(longer)))


def score_phrases(counts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Score all phrases of two words or more by their weakest cut; ``counts`` as from ``count_phrases``.

    With ``a`` occurrences of a phrase, ``l`` and ``r`` of its two parts and ``n`` words in the
    language, a cut scores 1000 * a * n / (l * r), rounded down. Phrases that only ever
    occur within one longer phrase are left out.
    """
    phrases = counts.filter("phrase != ''")
    words = F.split("phrase", " ")
    forward = _stream(phrases, words, "beginnings", "longer_right")
    backward = _stream(phrases, F.reverse(words), "endings", "longer_left").withColumn("words", F.reverse("words"))
    both = forward.hint("merge").join(backward, ["lang", "words"]).withColumn("a", F.element_at("endings", -1))
    both = both.filter("longer_right < a AND longer_left < a").join(
        counts.filter("phrase = ''").select("lang", F.col("n").alias("total")), "lang")
    # Products of two counts may pass 64 bits.
    a, total = F.col("a").cast("decimal(19,0)"), F.col("total").cast("decimal(19,0)")
    cuts = []
    for k in range(1, longest):
        left, right = F.get("beginnings", F.lit(k - 1)), F.get("endings", F.size("words") - k - 1)
        score = F.call_function("div", a * total * F.lit(1000).cast("decimal(4,0)"), left.cast("decimal(19,0)") * right.cast("decimal(19,0)"))
        cuts.append(F.when(F.size("words") > k, F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r"))))
    return (both.withColumn("cut", F.array_min(F.array(*cuts)))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def best_collocations(documents: DataFrame, per_lang: int = 2000, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``per_lang`` phrases with the highest scores of each language, with their ``rank``."""
    scored = score_phrases(stored(count_phrases(documents, least, longest), "phrase-counts"), longest)
    order = W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= per_lang)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return best_collocations(spark.read.parquet(f"{location}/documents.parquet"))

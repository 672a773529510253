"""Filter documents by simple measures whose cutoffs are set from labelled examples.

A document is rejected when one of its measures is above the cutoff for texts of its
length. Cutoffs are set so that good documents are rarely rejected, with a guarantee: for
every stratum and measure, cutoffs are tried from lenient to strict on labelled good
documents, and a cutoff counts as safe while an exact binomial bound on its rate of false
rejections stays within the allowed risk. Testing stops at the first unsafe cutoff, and
the confidence is split over all strata and measures, so that all guarantees hold
together. Among safe cutoffs, the one that best separates bad from good is used; a
measure that separates nothing gets no cutoff.

Null texts have no words. Measures cover whole texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.tables import stored
from jobtrail.llm.text_blocks import NOT_BLANK, TextBlock, byte_class, find_words, hash_spans, hash_windows, scramble, text_blocks

REPEAT_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts", "n_echoes")
# Each measure is one count per another.
MEASURES = {"symbols": ("n_symbols", "n_words"), "shouts": ("n_shouts", "n_words"), "capitals": ("n_upper", "word_chars"),
            "repeats": ("n_repeat_words", "n_words"), "echoes": ("n_echoes", "n_words"), "same lines": ("n_dup_lines", "n_lines")}
LENGTH_BOUNDS = (50, 200, 1000)
STEPS = 50
RISK = 0.05
CONFIDENCE = 0.95

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHOUTS = np.isin(np.arange(256), list(b"!?"))
_UPPER = byte_class((0x41, 0x5A))
_CHARACTER_START = ~byte_class((0x80, 0xBF))


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again within their owner; and which are not the first of their kind."""
    keys = scramble(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, later


def measure_block(block: TextBlock) -> np.ndarray:
    """The counts of ``COUNTS``, one row per text."""
    words = find_words(block, NOT_BLANK)
    inside = np.concatenate([[0], np.cumsum(NOT_BLANK[block.data])])

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[block.starts[1:]] - total[block.starts[:-1]]

    # Lines end at a line feed or with their text.
    feeds = np.flatnonzero(block.data == 0x0A)
    line_owner = np.concatenate([np.searchsorted(block.starts, feeds, side="right") - 1, np.arange(block.rows)])
    ends = np.concatenate([feeds, block.starts[1:]])
    order = np.lexsort((ends, line_owner))
    ends, line_owner = ends[order], line_owner[order]
    begins = np.concatenate([[0], ends[:-1] + 1])
    new_text = np.concatenate([[True], line_owner[1:] != line_owner[:-1]])
    begins[new_text] = block.starts[line_owner[new_text]]
    worded = inside[ends] > inside[begins]
    begins, ends, line_owner = begins[worded], ends[worded], line_owner[worded]
    _, later = _repeated(line_owner, hash_spans(block.data, begins, ends))
    n_lines = np.bincount(line_owner, minlength=block.rows)
    n_dup_lines = np.bincount(line_owner[later], minlength=block.rows)

    hashes, owner = hash_spans(block.data, words.begin, words.end), words.owner
    echoes = np.zeros(len(hashes), bool)
    echoes[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    windows = hash_windows(hashes, REPEAT_WORDS)
    whole = owner[:len(windows)] == owner[REPEAT_WORDS - 1:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    again, _ = _repeated(owner[at], windows[at])
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + REPEAT_WORDS, -1)
    covered = np.cumsum(cover)[:-1] > 0
    return np.column_stack([
        words.counts, per_text(NOT_BLANK[block.data] & _CHARACTER_START[block.data]), per_text(_SYMBOLS[block.data]), n_dup_lines,
        np.bincount(owner[covered], minlength=block.rows), n_lines, per_text(_UPPER[block.data]), per_text(_SHOUTS[block.data]),
        np.bincount(owner[echoes], minlength=block.rows)]).astype(np.int64)


def measure_documents(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``COUNTS`` for every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *map(measure_block, text_blocks(batch.column("text")))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in counts.T)], ["doc_id", *COUNTS])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(measure, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS)))


def rejection_bound(rejected: int, total: int, error: float) -> float:
    """The exact upper bound on a rate after ``rejected`` of ``total`` cases, wrong with chance ``error``."""
    if rejected >= total:
        return 1.0
    ways = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        chance = sum(math.exp(w + k * math.log(rate) + (total - k) * math.log1p(-rate)) for k, w in enumerate(ways)) if rate < 1 else 0
        low, high = (rate, high) if chance > error else (low, rate)
    return high


def safe_cutoff(good: list[int], bad: list[int], risk: float, error: float) -> int | None:
    """The best safe step to reject above, from counts of documents per step of a measure."""
    total, total_bad = sum(good), sum(bad)
    best, found, lost, caught = 0.0, None, 0, 0
    for step in range(len(good) - 1, 0, -1):
        lost += good[step]
        caught += bad[step]
        # The allowed number is a small share of the total, so the exact bound stays cheap.
        if lost > risk * total or rejection_bound(lost, total, error) > risk:
            break
        gain = caught / max(1, total_bad) - lost / max(1, total)
        if gain > best:
            best, found = gain, step - 1
    return found


def stratum() -> Column:
    """Number of the length class of a text."""
    return sum(((F.col("n_words") >= bound).cast("int") for bound in LENGTH_BOUNDS), F.lit(0))


def _step(name: str) -> Column:
    count, per = MEASURES[name]
    return F.least(F.lit(STEPS), F.ceil(F.col(count) * STEPS / F.greatest(F.col(per), F.lit(1)))).cast("int")


def set_cutoffs(measured: DataFrame, labels: DataFrame, label: str = "quality", risk: float = RISK,
                confidence: float = CONFIDENCE) -> dict[tuple[int, str], int]:
    """Cutoffs by stratum and measure, learnt from all labelled documents.

    All documents with a label count; only sums per stratum, measure and step reach the driver.
    """
    rows = measured.join(labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("label")), "doc_id")
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), _step(name).alias("step")) for name in MEASURES]))
    counts = (rows.select(stratum().alias("stratum"), "label", steps.alias("at")).groupBy("stratum", "at.measure", "at.step", "label")
              .agg(F.count(F.lit(1)).alias("n")).collect())
    tables = defaultdict(lambda: ([0] * (STEPS + 1), [0] * (STEPS + 1)))
    for r in counts:
        tables[r.stratum, r.measure][0 if r.label == 1 else 1][r.step] += r.n
    tests = (len(LENGTH_BOUNDS) + 1) * len(MEASURES)
    cutoffs = {key: safe_cutoff(good, bad, risk / len(MEASURES), (1 - confidence) / tests) for key, (good, bad) in tables.items()}
    return {key: step for key, step in cutoffs.items() if step is not None}


def apply_rules(measured: DataFrame, cutoffs: dict[tuple[int, str], int]) -> DataFrame:
    """Add ``broken``, the names of the measures above their cutoff."""
    broken = [F.when((stratum() == at) & (_step(name) > cutoff), F.lit(name)) for (at, name), cutoff in sorted(cutoffs.items())]
    return measured.withColumn("broken", F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>"))


def rule_verdicts(spark, location: str) -> DataFrame:
    """Counts and verdict of every document under fixed limits and learnt cutoffs."""
    measured = stored(measure_documents(spark.read.parquet(f"{location}/documents.parquet")), "rule-counts")
    judged = apply_rules(measured, set_cutoffs(measured, spark.read.parquet(f"{location}/labels.parquet")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                         (~failed & (F.size("broken") == 0)).alias("kept"), "broken")

"""Score the quality of texts by attention over their passages.

Labels say whether a whole document is good, not which part of it makes it so. Every
passage is encoded, a gated attention layer weighs the passages of a document against
each other, and the weighted mean of their encodings gives the score. Attention and
classifier are learnt together from document labels, in numpy, on the whole texts of a bounded sample of rows.

Null and empty texts count as one passage without words and get a score like any other.
When there is nothing to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.tables import labelled_ids
from jobtrail.llm.text_blocks import NOT_BLANK, TextBlock, byte_class, find_words, hash_spans, lower_case, text_blocks

PASSAGE_WORDS = 64
LEXICAL_BINS = 32
HIDDEN = 16
TEXTS_PER_LABEL = 1500

_UPPER, _LOWER, _DIGIT = byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A)), byte_class((0x30, 0x39))
_MARKS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHOUTS = np.isin(np.arange(256), list(b"!?"))
_STOPS = np.isin(np.arange(256), list(b".,;:"))
_WIDE = byte_class((0x80, 0xFF))
_KINDS = np.zeros(256, np.uint8)
for _number, _table in enumerate((_UPPER, _LOWER, _DIGIT, _MARKS, _SHOUTS, _STOPS, _WIDE), 1):
    _KINDS[_table] = _number


def encode_passages(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start.

    A passage is 64 words in a row. Its features are the shares of kinds of characters,
    word lengths, how many of its words repeat one just before, and hashed word counts.
    """
    words = find_words(block, NOT_BLANK)
    parts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(parts)])
    rows = first[-1]
    place = first[words.owner] + (np.arange(len(words.begin)) - words.bounds[words.owner]) // PASSAGE_WORDS
    length = words.end - words.begin
    n = np.bincount(place, minlength=rows)
    size = np.bincount(place, weights=length, minlength=rows)
    # Every character inside a word is counted by kind for the passage of the word.
    inside = np.repeat(place, length) * 8 + _KINDS[block.data[NOT_BLANK[block.data]]]
    kinds = np.bincount(inside, minlength=rows * 8).reshape(rows, 8)[:, 1:] / np.maximum(size, 1)[:, None]
    hashes = hash_spans(lower_case(block.data), words.begin, words.end)
    again = np.zeros(len(hashes))
    for back in (1, 2, 3):
        again[back:] += hashes[back:] == hashes[:-back]
    bins = np.bincount(place * LEXICAL_BINS + (hashes >> np.uint64(40)).astype(np.int64) % LEXICAL_BINS,
                       minlength=rows * LEXICAL_BINS).reshape(rows, LEXICAL_BINS)
    per_word = 1 / np.maximum(n, 1)
    return np.column_stack([np.log1p(n), size * per_word, np.bincount(place, weights=again, minlength=rows) * per_word,
                            kinds, bins * per_word[:, None]]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """Encoder, gated attention and classifier; ``center`` and ``spread`` scale the features."""

    center: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        encoder, bias, view, gate, focus, classifier, offset = self.weights
        x = np.clip((passages - self.center) / self.spread, -8, 8)
        h = np.tanh(x @ encoder + bias)
        seen, open_ = np.tanh(h @ view), _sigmoid(h @ gate)
        pull = (seen * open_) @ focus
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        pull = np.exp(pull - np.maximum.reduceat(pull, first[:-1])[owner])
        share = pull / np.add.reduceat(pull, first[:-1])[owner]
        document = np.add.reduceat(share[:, None] * h, first[:-1], axis=0)
        return {"x": x, "h": h, "seen": seen, "open": open_, "owner": owner, "share": share, "document": document,
                "score": _sigmoid(document @ classifier + offset[0])}


def train(passages: np.ndarray, first: np.ndarray, labels: np.ndarray, good_share: float = 0.5,
          steps: int = 400, rate: float = 0.01) -> PassageAttention:
    """Fit attention and classifier together with Adam on documents of (passages, label).

    ``good_share`` is how much label 1 weighs: its share among all labels makes a score of
    0.5 the point where both labels are equally likely.
    """
    rng = np.random.default_rng(11)
    dim = passages.shape[1]
    weights = [rng.normal(0, dim ** -0.5, (dim, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, (HIDDEN, HIDDEN)),
               rng.normal(0, 0.3, (HIDDEN, HIDDEN)), rng.normal(0, 0.3, HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1)]
    model = PassageAttention(passages.mean(axis=0), passages.std(axis=0) + 0.01, weights)
    moments, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    balance = np.where(labels == 1, good_share / max(1, (labels == 1).sum()), (1 - good_share) / max(1, (labels == 0).sum()))
    for step in range(1, steps + 1):
        f = model.forward(passages, first)
        _, _, view, gate, focus, classifier, _ = weights
        error = (f["score"] - labels) * balance
        to_document = error[:, None] * classifier
        spread = to_document[f["owner"]]
        to_share = (spread * f["h"]).sum(axis=1)
        mean = np.add.reduceat(f["share"] * to_share, first[:-1])[f["owner"]]
        to_pull = f["share"] * (to_share - mean)
        to_seen = to_pull[:, None] * focus * f["open"] * (1 - f["seen"] ** 2)
        to_open = to_pull[:, None] * focus * f["seen"] * f["open"] * (1 - f["open"])
        to_h = (spread * f["share"][:, None] + to_seen @ view.T + to_open @ gate.T) * (1 - f["h"] ** 2)
        slopes = [f["x"].T @ to_h, to_h.sum(axis=0), f["h"].T @ to_seen, f["h"].T @ to_open,
                  (f["seen"] * f["open"]).T @ to_pull, f["document"].T @ error, error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, slopes, moments, squares):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return model


def training_passages(documents: DataFrame, known: DataFrame, label: str, per_label: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All passages, encoded, of at most ``per_label`` documents of each label."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for block in text_blocks(batch.column("text")):
                passages, first = encode_passages(block)
                values += [passages[low:high].tobytes() for low, high in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column(label), pa.array(values, pa.binary())], ["doc_id", "label", "passages"])

    chosen = labelled_ids(known, label, per_label)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = (documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(encode, f"doc_id {id_type}, label int, passages binary").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["passages"])))
    width = 10 + LEXICAL_BINS
    bags = [np.frombuffer(bytes(r["passages"]), np.float32).reshape(-1, width) for r in rows]
    return (np.concatenate(bags) if bags else np.zeros((0, width), np.float32),
            np.concatenate([[0], np.cumsum([len(b) for b in bags])]).astype(int), np.array([r["label"] for r in rows]))


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = TEXTS_PER_LABEL) -> DataFrame:
    """``doc_id``, ``score`` and the strongest ``passage`` (its number) of every document.

    ``labels`` holds ``doc_id`` and a column of 0 and 1; only the texts of its documents are
    learnt from.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias(label))
    passages, first, truth = training_passages(documents, known, label, per_label)
    good_share = known.agg(F.avg(label)).first()[0]
    model = documents.sparkSession.sparkContext.broadcast(train(passages, first, truth, good_share) if len(truth) else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, strongest = [], []
            for block in text_blocks(batch.column("text")):
                if model.value is None:
                    scores += [0.5] * block.rows
                    strongest += [0] * block.rows
                    continue
                encoded, starts = encode_passages(block)
                found = model.value.forward(encoded, starts)
                scores += found["score"].tolist()
                order = np.lexsort((-found["share"], found["owner"]))
                strongest += (order[starts[:-1]] - starts[:-1]).tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(strongest, pa.int32())],
                                             ["doc_id", "score", "passage"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(score, f"doc_id {id_type}, score double, passage int"))


def document_quality(spark, location: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    from jobtrail.llm.language_id import held_out

    labels = spark.read.parquet(f"{location}/labels.parquet").filter(~held_out(3, 1))
    scored = score_quality(spark.read.parquet(f"{location}/documents.parquet"), labels)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passage")

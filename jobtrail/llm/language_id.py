"""Identify the language of texts with a convolutional network over bytes.

A text is cut into windows of a fixed number of bytes. Filters of several widths slide
over each window, the largest response of each filter is kept, and a softmax layer turns
those into language probabilities. A text's probabilities are the mean of its windows',
weighted by how many letters they hold. Letter case, digits and punctuation play no part.

The network is trained in numpy on the whole texts of a bounded sample of labelled rows. A text that is null
or has no letter gets the language ``und`` and a score of 0; so does every text when
there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.llm.tables import hand_over_few_texts, labelled_ids
from jobtrail.llm.text_blocks import text_blocks

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
TEXTS_PER_LANGUAGE = 200
TRAINING_STEPS = 1800
STEP = 512  # windows at a time, so that responses stay in a few megabytes
UNKNOWN = "und"

# Letters in lower case and all bytes of non-ASCII characters stay; the rest reads as a space.
_CODES = np.full(256, 0x20, np.uint8)
_CODES[0x61:0x7B] = np.arange(0x61, 0x7B)
_CODES[0x41:0x5B] = np.arange(0x61, 0x7B)
_CODES[0x80:] = np.arange(0x80, 0x100)


@dataclass
class ByteConvNet:
    """Filters as one lookup table per byte position, and the softmax layer on top."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter in each window, and where it was."""
        flat, pooled, places = windows.reshape(-1), [], []
        for table, bias in zip(self.filters, self.biases):
            total = table[0][flat]
            for k in range(1, len(table)):
                total[:-k] += table[k][flat[k:]]
            total = total.reshape(*windows.shape, -1)[:, :windows.shape[1] - len(table) + 1]
            places.append(total)
            pooled.append(np.maximum(total.max(axis=1) + bias, 0))
        return np.concatenate(pooled, axis=1), places

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.output + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], epochs: int = 12, batch: int = 64, rate: float = 0.01) -> ByteConvNet:
    """Fit a network to labelled windows with Adam; the result depends on the data alone.

    Windows come in random order, ``epochs`` times or until ``TRAINING_STEPS`` batches are done.
    """
    rng = np.random.default_rng(7)
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    net = ByteConvNet(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                      rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, *net.biases, net.output, net.offset]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // batch)):
            if step == TRAINING_STEPS:
                return net
            x = windows[rows]
            pooled, responses = net.responses(x)
            error = net.probabilities(pooled)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            slopes = []
            for i, width in enumerate(WIDTHS):
                # Only the place with the largest response passes an error on to its filter.
                own, at = back[:, i * FILTERS:(i + 1) * FILTERS], responses[i].argmax(axis=1)
                slope = np.zeros_like(net.filters[i])
                for k in range(width):
                    np.add.at(slope[k], (np.take_along_axis(x, at + k, axis=1), np.arange(FILTERS)), own)
                slopes.append(slope)
            slopes += [back[:, i * FILTERS:(i + 1) * FILTERS].sum(axis=0) for i in range(len(WIDTHS))]
            slopes += [pooled.T @ error, error.sum(axis=0)]
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def cut_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with spaces; and each text's first window."""
    lengths = np.diff(starts)
    first = np.concatenate([[0], np.cumsum(-(-lengths // WINDOW))])
    padded = np.full(first[-1] * WINDOW, 0x20, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - starts[:-1], lengths)] = _CODES[data]
    return padded.reshape(-1, WINDOW), first


def training_windows(documents: DataFrame, label: str = "lang", per_label: int = TEXTS_PER_LANGUAGE) -> tuple[np.ndarray, list[str]]:
    """The whole texts of at most ``per_label`` rows of each language, cut into long and short windows."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, kept = [], []
            for doc, text, lang in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", label))):
                data, rng = np.frombuffer(text.encode(), np.uint8), np.random.default_rng(abs(hash(doc)))
                # Every other window is short, so that the network also learns from few words.
                sizes = rng.integers(8, 64, 2 * (len(data) // WINDOW + 1))
                sizes[::2] = WINDOW
                ends = np.cumsum(sizes)
                for part in np.split(_CODES[data], ends[ends < len(data)]):
                    if (part != 0x20).sum() > 1:
                        owners.append(lang)
                        kept.append(part.tobytes().ljust(WINDOW, b" "))
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.string()), pa.array(kept, pa.binary())], ["label", "bytes"])

    usable = documents.filter(F.col("text").isNotNull() & F.col(label).isNotNull())
    ids = labelled_ids(usable, label, per_label)
    rows = (usable.select("doc_id", F.col("text").cast("string").alias("text"), label).join(F.broadcast(ids.select("doc_id").distinct()), "doc_id")
            .mapInArrow(sample, "label string, bytes binary").collect())
    rows.sort(key=lambda r: (r["label"], bytes(r["bytes"])))
    return np.frombuffer(b"".join(bytes(r["bytes"]) for r in rows), np.uint8).reshape(-1, WINDOW), [r["label"] for r in rows]


def identify_languages(documents: DataFrame, labelled: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``language``, ``score`` and ``lettered`` of every document, learnt from ``labelled``.

    ``labelled`` holds ``doc_id``, ``text`` and ``lang``. Labels are never read from ``documents``.
    ``lettered`` tells texts with a letter, whose language is only unknown for want of labels,
    from those that have no language. Columns named in ``carried`` are handed on after these four.
    """
    hand_over_few_texts(documents.sparkSession)
    windows, labels = training_windows(labelled)
    net = documents.sparkSession.sparkContext.broadcast(train(windows, labels) if labels else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = net.value
        for batch in batches:
            names, scores = [], []
            for block in text_blocks(batch.column("text"), 1 << 18):
                if model is None:
                    names += [UNKNOWN] * block.rows
                    scores += [0.0] * block.rows
                    continue
                cut, first = cut_windows(block.data, block.starts)
                letters = (cut != 0x20).sum(axis=1).astype(np.float64)
                total = np.zeros((len(cut) + 1, len(model.languages)))
                for low in range(0, len(cut), STEP):
                    part = model.probabilities(model.responses(cut[low:low + STEP])[0])
                    total[low + 1:low + 1 + len(part)] = part * letters[low:low + STEP, None]
                np.cumsum(total, axis=0, out=total)
                weight = np.concatenate([[0], np.cumsum(letters)])
                weight = weight[first[1:]] - weight[first[:-1]]
                mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(weight, 1)[:, None]
                names += [model.languages[i] for i in mean.argmax(axis=1)]
                scores += np.clip(mean.max(axis=1), 0, 1).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), *map(batch.column, ("lettered", *carried))],
                ["doc_id", "language", "score", "lettered", *carried])

    text = F.col("text").cast("string")
    rows = documents.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
                            *[c for c in carried if c != "text"])
    schema = T.StructType([rows.schema["doc_id"], T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType()),
                           *[rows.schema[c] for c in ("lettered", *carried)]])
    found = rows.mapInArrow(predict, schema)
    return found.select("doc_id", F.when(F.col("lettered"), F.col("language")).otherwise(UNKNOWN).alias("language"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"), "lettered", *carried)


def held_out(parts: int, part: int):
    """Whether a document is kept back from learning: the CRC-32 of its id, as text, modulo ``parts`` is ``part``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark, location: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    found = identify_languages(documents, documents.filter(~held_out(4, 2)))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")

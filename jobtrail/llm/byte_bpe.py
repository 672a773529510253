"""Encode texts as byte-level BPE tokens with their character offsets, and decode them again.

The ranks of a vocabulary are turned into merges for the ``tokenizers`` library, which does
all splitting and merging. It names bytes by visible characters; that table is reversed to
get the bytes of each token.

Texts are first cut where a blank follows a character that is none. No match of the split
pattern can cross such a cut, so equal pieces have equal tokens. Each different piece of a
block is encoded once at most, and a bounded number of short pieces is kept for later blocks.
Token offsets follow from the bytes of the tokens: a token that holds a part of a character
covers the whole character. Decoding joins the bytes of all tokens of a text before it reads
characters, so characters that are split over tokens come back whole.

A null text is encoded as an empty one, which has no tokens. Every row gives one row,
whether or not its id is null or repeated; an empty table gives an empty result. Columns
other than ``doc_id`` and the text or ids are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from jobtrail.llm.tables import hand_over_few_texts
from jobtrail.llm.text_blocks import TextBlock, byte_class, text_blocks

# How texts are split before merging: contractions, then runs of letters, digits, other signs and blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

BLOCK_BYTES = 4 << 20
PIECES_JOINED = 500
PIECES_KEPT = 500_000
LONGEST_KEPT = 64

_BLANK = byte_class((0x20, 0x20), (0x09, 0x0A), (0x0D, 0x0D))
_VISIBLE = byte_class((0x21, 0x7E))
_TAIL = byte_class((0x80, 0xBF))
# First bytes of characters of two and of three bytes among which there are no blanks.
_SOLID_TWO = byte_class((0xC3, 0xDF))
_SOLID_THREE = byte_class((0xE0, 0xE0), (0xE4, 0xEF))


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one base64 text and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges as the ranks say: always the pair whose token has the lowest rank."""
    names = byte_characters()
    named = {token: "".join(names[b] for b in token) for token in ranks}
    merges = sorted((rank, ranks[token[:i]], ranks[token[i:]], named[token[:i]], named[token[i:]])
                    for token, rank in ranks.items() for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
    # A piece that is a token itself is not put together from parts.
    tokenizer = Tokenizer(models.BPE(vocab={named[t]: r for t, r in ranks.items()}, merges=[m[3:] for m in merges], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


class ByteBpe:
    """Encodes and decodes many texts at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokenizer = build_tokenizer(ranks)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = [b""] * (max(ranks.values()) + 1)
        for name, i in self.tokenizer.get_vocab().items():
            tokens[i] = bytes(byte_of[c] for c in name)
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens])
        self.kept: dict[str, bytes] = {}

    @staticmethod
    def _cuts(block: TextBlock) -> np.ndarray:
        """Where a text begins, or a blank follows a character that surely is none."""
        data, n = block.data, len(block.data)
        solid, tail = _VISIBLE[data], _TAIL[data]
        solid[1:] |= tail[1:] & _SOLID_TWO[data[:-1]]
        solid[2:] |= tail[2:] & tail[1:-1] & _SOLID_THREE[data[:-2]]
        cut = np.zeros(n + 1, bool)
        cut[1:n] = solid[:-1] & _BLANK[data[1:]]
        cut[block.starts] = True
        return np.flatnonzero(cut[:n])

    def encode(self, block: TextBlock) -> list[np.ndarray]:
        """The token ids of each text."""
        cuts = self._cuts(block)
        if not len(cuts):
            return [np.zeros(0, np.int32)] * block.rows
        offsets = np.append(cuts, len(block.data))
        pieces = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(block.data)))
        coded = pieces.dictionary_encode()
        each, which = self._encode_pieces(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy()
        at = np.searchsorted(cuts, block.starts).tolist()
        return [np.frombuffer(b"".join([each[i] for i in which[low:high].tolist()]), np.int32) for low, high in zip(at[:-1], at[1:])]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as 32-bit integers."""
        if len(self.kept) > PIECES_KEPT:
            self.kept = {}
        unknown = [p for p in pieces if p not in self.kept]
        # Pieces with a blank only in front are encoded in a row, as that is where a text is cut.
        alike = [p for p in unknown if p[0].isspace() and not p[-1].isspace()]
        groups = [alike[i:i + PIECES_JOINED] for i in range(0, len(alike), PIECES_JOINED)]
        groups += [[p] for p in unknown if not p[0].isspace() or p[-1].isspace()]
        found: dict[str, bytes] = {}
        for group, encoding in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoding.ids, np.int32)
            ends = np.cumsum([len(p.encode()) for p in group])
            upto = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 4).tolist()
            raw = ids.tobytes()
            found.update(zip(group, [raw[low:high] for low, high in zip([0, *upto[:-1]], upto)]))
        coded = [self.kept.get(p) or found[p] for p in pieces]
        self.kept.update((p, ids) for p, ids in found.items() if len(p) <= LONGEST_KEPT)
        return coded

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens, end to end."""
        return b"".join([self.tokens[i] for i in ids.tolist()])

    def offsets(self, text: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first character of each token of a text, given by its bytes, and the one after its last."""
        ends = np.cumsum(self.lengths[ids])
        begins = ends - self.lengths[ids]
        tail = _TAIL[text]
        upto = np.concatenate([[0], np.cumsum(~tail)])
        # Inside a character, the bytes so far already count it.
        return upto[begins] - tail[begins], upto[ends]


@lru_cache(maxsize=2)
def load_codec(ranks: str) -> ByteBpe:
    """The codec of a rank file, built once in each Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps all cores busy.
    return ByteBpe(read_ranks(ranks))


def default_ranks() -> str:
    """The multilingual ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids``, and ``begins`` and ``ends``, the characters that each token covers.

    ``ranks`` is the path of a rank file that all Python workers can read.
    """
    hand_over_few_texts(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks)
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids = codec.encode(block)
                spans = [codec.offsets(block.data[low:high], own) for low, high, own in zip(block.starts[:-1], block.ends, ids)]
                lists = [pa.array(values, pa.list_(pa.int32())) for values in (ids, [s[0] for s in spans], [s[1] for s in spans])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, block.rows), *lists], ["doc_id", "ids", "begins", "ends"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.selectExpr("doc_id", "CAST(text AS string) AS text").mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>, begins array<int>, ends array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``text`` of token ``ids``.

    Null ids give a null text. If ids were cut off within a character, its remains are read
    as U+FFFD.
    """
    hand_over_few_texts(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks)
        for batch in batches:
            texts = [codec.decode(ids.values.to_numpy()).decode("utf-8", "replace") if ids.is_valid else None for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, text string")


def _digests(ranks: str) -> Callable:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(ranks)
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                ids = codec.encode(block)
                columns = [pa.array(list(map(len, ids)), pa.int64()), pa.array([hashlib.sha256(i.astype("<u4")).hexdigest() for i in ids], pa.string()),
                           pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, block.rows), *columns],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return digest


def token_digests(spark: SparkSession, location: str, ranks: str | None = None) -> DataFrame:
    """Tokens of every document, with digests of their ids and of the bytes decoded from these."""
    hand_over_few_texts(spark)
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return documents.mapInArrow(_digests(ranks or default_ranks()), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

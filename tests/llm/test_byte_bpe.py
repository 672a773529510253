"""Encoding and decoding against the library that defines the ranks. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from jobtrail.llm.byte_bpe import SPLIT_PATTERN, decode_ids, default_ranks, encode_texts, load_codec, read_ranks, token_digests
from jobtrail.llm.text_blocks import text_blocks


@pytest.fixture(scope="module")
def known():
    return tiktoken.Encoding("known", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks()), special_tokens={})


def random_texts(rng, n):
    alphabets = ["ab", "a  \n\t\r", "it's we'll ", "éàß 漢字 ", "   x　.", "01 9,.;", "🙂👍🏽 a", "\x00\x1c\x85 z", "हिन्दी पाठ "]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 60))) for _ in range(n)]


def test_ids_match_the_defining_library(known):
    texts = [None, "", "  ", "<|endoftext|>", "a" * 5000, " " * 3000, *random_texts(random.Random(2), 20_000)]
    codec = load_codec(default_ranks())
    for limit in (1, 1 << 20):
        some = texts if limit > 1 else texts[:300]
        found = [ids.tolist() for block in text_blocks(pa.array(some), limit) for ids in codec.encode(block)]
        assert found == [known.encode_ordinary(t or "") for t in some]


def test_offsets_cover_each_character(spark, known):
    texts = random_texts(random.Random(5), 400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_texts(docs, default_ranks()).collect():
        # The character that each byte of the text belongs to.
        owner = [i for i, c in enumerate(texts[row.doc_id]) for _ in c.encode()]
        at, expected = 0, []
        for size in (len(known.decode_single_token_bytes(i)) for i in row.ids):
            expected.append((owner[at], owner[at + size - 1] + 1))
            at += size
        assert at == len(owner) and list(zip(row.begins, row.ends)) == expected


def test_round_trip_of_odd_documents(spark, odd_documents, no_documents):
    back = decode_ids(encode_texts(odd_documents, default_ranks()), default_ranks())
    wanted = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    assert {r.doc_id: r.text for r in back.collect()} == wanted
    assert decode_ids(encode_texts(no_documents, default_ranks()), default_ranks()).count() == 0


def test_ids_cut_within_a_character(spark, known):
    ids = known.encode_ordinary("ok 🦜")
    assert len(known.decode_single_token_bytes(ids[-1])) < 4, "the last character takes several tokens"
    rows = spark.createDataFrame([(1, ids), (2, ids[:-1]), (3, None), (None, [])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in decode_ids(rows, default_ranks()).collect()}
    assert found[1] == "ok 🦜" and found[2].startswith("ok ") and found[2].endswith("�") and found[3] is None and found[None] == ""


def test_digests_of_all_documents(spark, scratch, known, odd_documents):
    rows = odd_documents.union(odd_documents.filter("doc_id < 9"))
    rows.write.parquet(f"{scratch}/documents.parquet")
    found = sorted(map(tuple, token_digests(spark, scratch).collect()))
    wanted = []
    for r in rows.collect():
        ids = known.encode_ordinary(r.text or "")
        wanted.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest()))
    assert found == sorted(wanted)

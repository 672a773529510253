"""Learnt models: held-out accuracy on made-up texts, odd rows and empty tables."""

import random

from jobtrail.llm.language_id import identify_languages, training_windows
from jobtrail.llm.quality_model import PASSAGE_WORDS, score_quality, training_passages
from tests.llm.conftest import words

ALPHABETS = {"xa": "aeioumnprst", "xb": "aeiouäökhtv", "xc": "ыиаонтсвл"}


def test_language_of_unseen_texts(spark, odd_documents, no_documents):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randint(3, 80), ALPHABETS[lang]), lang) for i, lang in enumerate(sorted(ALPHABETS) * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.drop("lang"), docs.filter("doc_id % 2 = 0")).join(docs, "doc_id").filter("doc_id % 2 = 1")
    assert found.filter("language = lang").count() > 0.97 * found.count()
    odd = {r.doc_id: r for r in identify_languages(odd_documents, docs).collect()}
    assert len(odd) == odd_documents.count()
    assert {d for d, r in odd.items() if r.language == "und"} == {0, 1, 2, 10}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert identify_languages(odd_documents, no_documents).filter("language = 'und'").count() == len(odd)
    assert identify_languages(no_documents, docs).count() == 0


def test_quality_of_unseen_texts(spark, odd_documents, no_documents):
    rng = random.Random(2)

    def text(good):
        # Only one passage of a bad text is noisy; the label covers the whole text.
        return " ".join([words(rng, 150), words(rng, 64) if good else " ".join(w + "%%%" for w in words(rng, 64).split(" ")), words(rng, 150)])

    docs = spark.createDataFrame([(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)], "doc_id long, text string, quality int")
    found = score_quality(docs.drop("quality"), docs.filter("doc_id % 2 = 0")).join(docs, "doc_id").filter("doc_id % 2 = 1")
    assert found.filter("(score >= 0.5) = (quality = 1)").count() > 0.97 * found.count()
    assert found.filter("quality = 0 AND passage BETWEEN 2 AND 3").count() > 50, "attention finds the noisy passage"
    assert score_quality(odd_documents, docs).filter("score BETWEEN 0 AND 1").count() == odd_documents.count()
    assert score_quality(odd_documents, docs.limit(0)).filter("score = 0.5").count() == odd_documents.count()
    assert score_quality(no_documents, docs).count() == 0


def test_models_learn_from_whole_texts(spark):
    # Only the end of these made-up texts tells which label they have.
    rng = random.Random(3)
    rows = [(i, words(rng, 3000, "aeiou") + " " + words(rng, 500, "bcdf" if i % 2 else "klmn"), i % 2) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    windows, labels = training_windows(docs.withColumn("lang", docs.quality.cast("string")))
    letters = sum(len(text) - text.count(" ") for _, text, _ in rows)
    assert len(windows) == len(labels) and (windows != 0x20).sum() > 0.99 * letters
    passages, first, truth = training_passages(docs, docs.select("doc_id", "quality"), "quality", 10)
    assert len(truth) == 8 and first[-1] == len(passages) == 8 * -(-3500 // PASSAGE_WORDS)

"""Phrase counts and scores against a plain count of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter

from jobtrail.llm.collocations import best_collocations, count_phrases, score_phrases


def plain(rows, per_lang, least, longest):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    found = {}
    for p in often.keys() - covered:
        lang, a, n = p[0], often[p], totals[p[0]]
        cuts = [(1000 * a * n // (counts[p[:k]] * counts[(lang, *p[k:])]), k) for k in range(2, len(p))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((" ".join(p[1:]), a, counts[p[:k]], counts[(lang, *p[k:])], n, score))
    return {(lang, i + 1, *row) for lang, rows in found.items()
            for i, row in enumerate(sorted(rows, key=lambda r: (-r[-1], -r[1], r[0].encode()))[:per_lang])}


def random_rows(rng, n):
    chunks = ["new York city", "of the", "a", "b", "the", "é x", "to be or not to be", "A\x01", "a a a"]
    return [(rng.choice([None, "en", "und", "de"]), rng.choice([None, ""]) if i % 20 == 0 else
             "".join(rng.choice(chunks) + rng.choice([" ", " ", "\t ", ". ", "\n"]) for _ in range(rng.randint(0, 60)))) for i in range(n)]


def test_phrases_match_a_plain_count(spark):
    rows = random_rows(random.Random(1), 300)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    for per_lang, least in ((1000, 8), (7, 3)):
        found = best_collocations(docs, per_lang, least)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert set(map(tuple, found.collect())) == plain(rows, per_lang, least, 5)


def test_filter_only_saves_work(spark):
    docs = spark.createDataFrame(random_rows(random.Random(2), 100), "lang string, text string")
    wide, narrow = (set(map(tuple, count_phrases(docs, 5, 5, bits).collect())) for bits in (1 << 26, 32))
    assert wide == narrow and len(wide) > 50


def test_products_beyond_64_bits(spark):
    n, a, left, right = 10**15 + 7, 10**12 + 3, 3 * 10**12 + 1, 10**12 + 9
    rows = [("en", "", n), ("en", "a", left), ("en", "b", right), ("en", "a b", a)]
    found = score_phrases(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [tuple(r) for r in found] == [("en", "a b", a, left, right, n, 1000 * a * n // (left * right))]


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    assert best_collocations(no_documents).count() == 0
    rows = [(r.lang, r.text) for r in odd_documents.select("lang", "text").collect()]
    assert set(map(tuple, best_collocations(odd_documents, 50, 3).collect())) == plain(rows, 50, 3, 5)

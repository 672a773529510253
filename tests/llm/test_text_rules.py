"""Personal data, quality rules and measures on single texts."""

import random
import re
from collections import Counter

import pyarrow as pa

from jobtrail.llm.personal_data import find_spans, luhn, mod_97, personal_data
from jobtrail.llm.quality_rules import apply_rules, measure_block, measure_documents, rejection_bound, safe_cutoff, set_cutoffs
from jobtrail.llm.text_blocks import text_blocks
from tests.llm.conftest import words


def test_confirmed_spans():
    # Invented addresses and well-known test numbers.
    text = "Mail ann.b@mail.example.com, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, call +1 (425) 555-0100, IBAN GB82 WEST 1234 5698 7654 32."
    found = [(s.kind, text[s.start:s.end]) for s in find_spans(text)]
    assert found == [("email", "ann.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (425) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert find_spans(None) == find_spans("") == find_spans("4111 1111 1111 1112 a@b @c.d") == []
    assert not luhn("4111111111111112") and not mod_97("GB83WEST12345698765432")


def test_context_moves_the_score():
    near, far, other = (find_spans(t + " 4111111111111111")[0].score for t in ("credit card", "see", "serial"))
    assert near > far > other


def test_plain_patterns_agree_on_random_text():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    keep = {"email": lambda t, d: True, "ip": lambda t, d: all(int(p) <= 255 for p in t.split(".")),
            "card": lambda t, d: 12 <= len(d) <= 19 and luhn(d), "phone": lambda t, d: 9 <= len(d) <= 15}
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choices("ab@@..--++ (0123456789", k=60))
        expected = {(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if keep[k](m[0], re.sub(r"\D", "", m[0]))}
        assert {s[:3] for s in find_spans(text) if s.kind in patterns} == expected


def test_long_runs_are_searched_in_time():
    assert find_spans("1" * 200_000) == find_spans("a" * 200_000 + "@") == find_spans("256." * 50_000) == []


def plain_counts(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    again = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)]


def test_measures_match_plain_counts():
    rng = random.Random(6)
    texts = [None, "", "\n\n", "é #\n\né #\n", *("".join(rng.choices("ab \n#é", k=rng.randint(0, 80))) for _ in range(500)), words(rng, 300, "ab")]
    found = [row for block in text_blocks(pa.array(texts), 200) for row in measure_block(block)[:, :5].tolist()]
    assert found == [plain_counts(t) for t in texts]


def test_cutoffs_are_safe_and_useful():
    assert abs(rejection_bound(0, 100, 0.05) - (1 - 0.05 ** 0.01)) < 1e-9
    assert safe_cutoff([990, 5, 5, 0], [0, 10, 0, 90], 0.01, 0.05) == 2, "stricter steps lose too many good texts"
    assert safe_cutoff([50, 0, 0], [0, 0, 50], 0.01, 0.05) is None, "too few examples for a guarantee"
    assert safe_cutoff([5000, 0], [5000, 0], 0.01, 0.05) is None, "a measure that separates nothing"


def test_learnt_rules_reject_bad_texts_only(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(w + "###" if i % 5 == 0 else w for w in words(rng, 20).split(" ")), int(i % 5 > 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    measured = measure_documents(docs)
    judged = apply_rules(measured, set_cutoffs(measured, docs)).join(docs, "doc_id")
    assert judged.filter("(size(broken) = 0) != (quality = 1)").count() == 0


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (odd_documents, no_documents):
        assert personal_data(docs).count() == docs.count()
        measured = measure_documents(docs)
        assert apply_rules(measured, set_cutoffs(measured, labels)).filter("size(broken) = 0").count() == docs.count()

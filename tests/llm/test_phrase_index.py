import numpy as np

from jobtrail.llm.phrase_index import find_test_passages, phrase_places

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def search(spark, texts, items, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_test_passages(docs, spark.createDataFrame(items, "item_id string, text string"), **options)
    return {r.doc_id: (r.n_words, r.n_hit, sorted({m["item"] for m in r.matches if not m.near}), [m["start"] for m in r.matches if m.near]) for r in found.collect()}


def test_exact_phrases(spark):
    texts = [f"Before, {PASSAGE.upper()}! after", PASSAGE.replace("six", "6th"), "short item here", "item here", None, "", f"{PASSAGE} {PASSAGE}",
             " ".join(PASSAGE.split()[:6]), " ".join(PASSAGE.split()[6:])]
    found = search(spark, texts, [("a", PASSAGE), ("b", "Short item"), ("c", ""), ("d", None), (None, PASSAGE), ("b", "other text")])
    assert found[0] == (14, 12, ["a"], [])
    assert found[1] == (12, 0, [], [])
    assert found[2] == (3, 2, ["b"], [])
    assert found[3][1] == found[4][0] == found[5][0] == 0
    assert found[6] == (24, 24, ["a"], [])
    assert found[7][1] == found[8][1] == 0, "a phrase must not run from one document into the next"


def test_passages_of_items_without_an_id(spark):
    found = search(spark, [f"before {PASSAGE}", "other words"], [(None, PASSAGE), ("a", "words")])
    assert found == {0: (13, 12, [], []), 1: (2, 1, ["a"], [])}


def test_proximity(spark):
    inserted = PASSAGE.replace("six", "six and").split()[:11]
    found = search(spark, [" ".join(inserted)], [("a", PASSAGE)], tolerance=1)
    assert found[0][1:] == (0, [], [0])


def test_places_by_intersection():
    lists = [np.array([1, 5, 9]), np.array([2, 6, 20]), np.array([3, 7, 11])]
    assert phrase_places(lists).tolist() == [1, 5]
    assert phrase_places([np.array([4]), np.array([9])], tolerance=3).tolist() == []


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    assert find_test_passages(odd_documents, items).count() == odd_documents.count()
    assert find_test_passages(odd_documents, items.limit(0)).filter("n_hit = 0").count() == odd_documents.count()
    assert find_test_passages(no_documents, items).count() == 0

"""Ranked search against scores worked out one document at a time."""

import math
import random
import re
from collections import Counter

from ledgerlake.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, k):
    words = [(i, _words(t)) for i, t in docs]
    n_docs, n_all = sum(bool(w) for _, w in words), sum(len(w) for _, w in words)
    held = Counter(w for _, own in words for w in set(own))
    out = []
    for item, text in items:
        scores = []
        for doc_id, own in words:
            times, score = Counter(own), 0
            length = 25 + 75 * len(own) * n_docs // n_all
            for w in _words(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                score += weight * (10**9 * times[w] // (1000 * times[w] + 8 * length))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        out += [(item, rank, doc_id, -s)
                for rank, (s, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranks_match_scoring_every_document(spark):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "l'été", "日本", "X9"]

    def text(n):
        return " ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(64)], k=n))

    docs = [(i * 7 % 1000, text(draw.randint(0, 60))) for i in range(700)]
    docs += [(2000 + i, docs[3][1]) for i in range(40)] + [
        (None, "w1 w2"), (5000, None), (5001, "w1 " * 40_000), docs[3], docs[3]]
    items = [(i, text(draw.randint(1, 25))) for i in range(30)] + [
        (30, None), (31, "?!"), (32, "never seen"), (33, "w1 w2 w2 W2"), (33, "w5"), (None, "w7")]
    table = spark.createDataFrame(docs, "doc_id int, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = _ranked(docs, items, 10)
    for group_words, query_bytes in ((4_000_000, 4_000_000), (500, 700)):
        found = search(table, asked, max_query_bytes=query_bytes, group_words=group_words)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == want


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "")], "doc_id int, text string")
    items = spark.createDataFrame([("x", "b")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [("x", 1, 1)]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0

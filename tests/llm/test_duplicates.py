"""Duplicate search compared with brute force, on small rows made up here."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm.groups import components
from ledgerlake.llm.line_dedup import drop_repeated_lines
from ledgerlake.llm.passage_dedup import drop_repeated_passages
from ledgerlake.llm.shingle_join import drop_near_copies, near_documents
from ledgerlake.llm.suffix_sort import DEPTH, big_words, suffix_order
from ledgerlake.llm.vector_dedup import near_vectors

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: originals, copies with changed words, shared passages and odd rows."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 6))) for _ in range(400)]
    rows = []
    for i in range(0, 240, 4):
        words = rnd.choices(vocabulary, k=rnd.randint(1, 120))
        for k in range(rnd.randint(1, 4)):
            copy = list(words)
            for _ in range(rnd.randint(0, 2) if k else 0):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            for at in range(12, len(copy), 13):
                copy[at] += "\n"
            rows.append((i + k, " ".join(copy)))
    rows += [rows[3], (None, rows[5][1]), (500, None), (501, ""), (502, "\n\n"), (503, "!?"),
             (504, rows[9][1] + " tail"), (504, "another text under one id"), (505, "ab" * 200)]
    return rows


def _roots(n, linked):
    root = list(range(n))
    for _ in range(n):
        lower = [min([root[i]] + [root[j] for j in range(n) if linked[i][j]]) for i in range(n)]
        if lower == root:
            return root
        root = lower
    return root


def _word_ngrams(text):
    words = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_documents_match_all_pairs(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    sets = [_word_ngrams(t) for _, t in texts]
    linked = [[a is not b and bool(a) and len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    expected = sorted((str(i), sum(row)) for (i, _), row in zip(texts, linked, strict=True))
    judged = near_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_links) for r in judged) == expected
    root = _roots(len(texts), linked)
    classes = {}
    for (i, _), r in zip(texts, root, strict=True):
        classes.setdefault(r, []).append(10**9 if i is None else i)
    least = sorted(min(classes[r]) for r in root)
    assert sorted(10**9 if r.class_id is None else r.class_id for r in judged) == least
    rest = drop_near_copies(docs.withColumn("doc_key", F.lit("own")))
    assert rest.columns == ["doc_id", "text", "doc_key"]
    assert rest.count() == len(classes)
    assert sum(r.kept for r in judged) == len(classes)


def test_near_documents_without_rows_or_links(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_documents(empty).count() == 0
    assert drop_near_copies(spark.createDataFrame([(1, None), (2, "one")], SCHEMA)).count() == 2


def test_one_of_many_equal_rows_stays(spark):
    rows = [(1, "one text loaded twice")] * 2 + [(None, "copies without an id")] * 50 + [(2, "")] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    assert near_documents(docs).where("kept").count() == 3
    assert sorted(r.text for r in drop_near_copies(docs).collect()) == sorted({t for _, t in rows})


def test_lone_pairs_just_above_the_threshold_are_linked(spark):
    # Made-up texts of 100 word n-grams, each with a shortened copy that has 80 to 85 of them.
    rnd = np.random.default_rng(11)
    rows = []
    for i in range(4000):
        words = rnd.integers(0, 10**9, 104).astype(str).tolist()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:84 + i % 6]))]
    judged = near_documents(spark.createDataFrame(rows, SCHEMA))
    assert judged.where("n_links = 0").count() <= 0.001 * len(rows)


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 5:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    long_, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))


def test_line_removal_matches_a_search_of_all_earlier_lines(spark, texts):
    rows = [r for r in texts if r[0] is not None and r[0] != 504]
    result = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    seen, expected = [], {}
    for i, text in sorted(set(rows), key=lambda r: r[0]):
        lines = [x for x in (text or "").split("\n") if x.strip(" ")]
        kept = []
        for line in lines:
            words = line.strip(" ").lower().split(" ")
            if not any(words == s or _one_edit(words, s) for s in seen):
                kept.append(line)
            seen.append(words)
        expected[i] = text if len(kept) == len(lines) else "\n".join(kept)
    assert {r.doc_id: r.text for r in result} == expected
    assert len(result) == len(rows)
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def _word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_longer_lines_may_differ_in_more_words(spark):
    # Made-up lines of few different words, each with copies that have up to seven edits.
    rnd = random.Random(8)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 6))) for _ in range(150)]
    lines = []
    for _ in range(50):
        base = rnd.choices(vocabulary, k=rnd.randint(18, 65))
        for _ in range(4):
            copy = list(base)
            for _ in range(rnd.randint(0, 7)):
                at = rnd.randrange(len(copy))
                copy[at:at + rnd.randint(0, 1)] = rnd.choices(vocabulary, k=rnd.randint(0, 1))
            lines.append(copy)
    rnd.shuffle(lines)
    expected = {i for i, a in enumerate(lines) if not any(
        _word_edits(a, b) <= max(1, min(len(a), len(b)) // 10) for b in lines[:i])}
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], SCHEMA)
    rows = drop_repeated_lines(docs).where("n_kept = 1").collect()
    assert {r.doc_id for r in rows} == expected


def _made_up_word(rnd, end):
    return "".join(rnd.choices("abcdefghilmnorstu", k=rnd.randint(2, 7))) + end


def test_evenly_spread_edits_are_found_in_lines_of_any_length(spark):
    # Made-up lines, each with a copy in which every tenth word differs. Words of the second half
    # all end in one letter, so that lines have no cuts or one behind every word.
    rnd = random.Random(3)
    lines = []
    for i in range(120):
        end = "" if i < 60 else "es"[i % 2]
        base = [_made_up_word(rnd, end) for _ in range(rnd.randint(2, 30) * 10)]
        copy = list(base)
        for at in range(rnd.randrange(10), len(copy), 10):
            copy[at] = _made_up_word(rnd, end)
        lines += [base, copy]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], SCHEMA)
    kept = {r.doc_id for r in drop_repeated_lines(docs).where("n_kept = 1").collect()}
    assert kept == set(range(0, len(lines), 2))


def test_edits_are_found_where_a_second_one_becomes_allowed(spark):
    # Made-up lines of 19 to 21 words, each with a shorter, an equally long and a longer copy.
    rnd = random.Random(6)
    rows, expected = [], set()
    for n in (19, 20, 21) * 5:
        base = [_made_up_word(rnd, "") for _ in range(n)]
        at, new = rnd.randrange(n - 1), [_made_up_word(rnd, "") for _ in range(2)]
        expected.add(len(rows))
        if n < 20:
            expected.add(len(rows) + 3)
        rows += [base, base[:at] + base[at + 1:], base[:at] + new[:1] + base[at:],
                 base[:at] + new + base[at + 2:]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], SCHEMA)
    kept = {r.doc_id for r in drop_repeated_lines(docs).where("n_kept = 1").collect()}
    assert kept == expected


def test_corpus_stage_drops_documents_of_one_edited_long_line(spark):
    # Made-up lines whose words all end in one letter, each with a copy with every tenth changed.
    rnd = random.Random(4)
    rows = []
    for i in range(0, 40, 2):
        words = [_made_up_word(rnd, "e") for _ in range(60)]
        copy = [_made_up_word(rnd, "e") if at % 10 == 5 else w for at, w in enumerate(words)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(copy))]
    docs = spark.createDataFrame(rows, SCHEMA)
    rest = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(map(tuple, rest)) == rows[::2]


def test_passage_removal_matches_all_substrings(spark, texts):
    # Made-up documents put together from few pieces, which they often repeat themselves.
    rnd = random.Random(1)
    pieces = ["".join(rnd.choices("abcdefgh é", k=rnd.randint(10, 90))) for _ in range(60)]
    texts = texts + [(1000 + i, "".join(rnd.choices(pieces, k=rnd.randint(0, 14))))
                     for i in range(400)]
    texts += [(2000, "a" * 500 + "b"), (2001, "c" + "a" * 700), (2002, "x" + "ab" * 200 + "y")]
    first = {}
    order = {i: 10**9 if i is None else i for i, _ in texts}
    for i, text in texts:
        data = (text or "").encode()
        for s in range(len(data) - 49):
            first[data[s:s + 50]] = min(order[i], first.get(data[s:s + 50], 10**9))
    expected = []
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 49):
            if first[data[s:s + 50]] < order[i]:
                gone[s:s + 50] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected.append((order[i], len(data), int(gone.sum()), spans,
                         bytes(np.frombuffer(data, np.uint8)[~gone])))
    docs = spark.createDataFrame(texts, SCHEMA).withColumns({"doc": F.lit(1), "kept": F.lit(2)})
    rows = drop_repeated_passages(docs).collect()
    assert sorted((order[r.doc_id], r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                  for r in rows) == sorted(expected)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_suffix_order_sorts_small_alphabets():
    rnd = np.random.default_rng(3)
    for _ in range(200):
        text = np.append(rnd.integers(0, 4, rnd.integers(1, 70)), 0).astype(np.uint8)
        order = suffix_order(text, big_words(text)).tolist()
        keys = [(text[i:].tobytes() + bytes(DEPTH))[:DEPTH] for i in order]
        assert sorted(order) == list(range(len(text))) and keys == sorted(keys)


def test_near_vectors_match_all_pairs(spark):
    rnd = np.random.default_rng(1)
    base = rnd.normal(size=(60, 24))
    x = np.concatenate([base, base[:40] + rnd.normal(size=(40, 24)) * 0.25, base[:20]])
    labels = [int(k) for k in rnd.integers(0, 2, len(x))]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels, strict=True))]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1),
           (903, x[0].tolist(), None), (904, [None] * 24, 0), (905, [1.0, 2.0], 0), (906, [], 0)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels) & ~np.eye(len(x), dtype=bool)
    root = _roots(len(x), linked.tolist())
    vectors = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int")
    judged = {r.vec_id: r for r in near_vectors(vectors).collect()}
    assert linked.sum() > 40
    for i in range(len(x)):
        assert (judged[i].n_links, judged[i].component_id) == (linked[i].sum(), root[i])
        assert judged[i].kept == (root[i] == i)
    assert all(judged[i].n_links == 0 and judged[i].kept for i, _, _ in odd)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)]
    found = components(spark.createDataFrame(edges, "id long, root long")).distinct().collect()
    assert {r.id: r.component for r in found} == {
        **dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}

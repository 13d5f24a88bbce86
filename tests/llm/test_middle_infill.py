"""Fill-in-the-middle texts against a plain rebuild, and the wavelet matrix against counting."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlake.llm.middle_infill import move_middles, restore_text
from ledgerlake.llm.wavelet import WaveletMatrix

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def test_ranks_equal_counts():
    codes = np.random.default_rng(3).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(codes, 3)
    at = np.arange(1001)
    for code in range(8):
        assert (matrix.rank(code, at) == np.append(0, np.cumsum(codes == code))).all()
    assert WaveletMatrix(codes[:0], 3).rank(2, np.array([0])).tolist() == [0]


def _expected(doc_id, text, seed):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    units = UNIT.findall(text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_a_plain_rebuild(spark):
    kinds = ["Hello, world! Ünï 12 €", "a", "", None, "no <P> mark", "<", "<P<S<M", "\n\n x\0y",
             "日本語 text 😀ok", "word " * 30_000, "é", "ab>cd<S"]
    rows = [(i if i % 29 else None, kinds[i % len(kinds)], "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    moved = move_middles(docs, seed=7)
    assert moved.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars",
                             "output"]
    got = moved.withColumn("back", restore_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[2:7] == _expected(r.doc_id, r.text, 7)
        assert r.back == (r.text or "")


def test_cuts_between_characters_and_no_rows(spark):
    docs = spark.createDataFrame([(i, "wörd") for i in range(200)], "doc_id int, text string")
    moved = move_middles(docs, unit="character", percent_moved=100)
    assert {r.prefix_chars for r in moved.collect()} == {0, 1, 2, 3, 4}
    assert move_middles(docs.limit(0)).count() == 0

"""Licence expressions and notices, against a plain search for phrases in word lists."""

import re

import pytest

from ledgerlake.llm.license_scan import scan_licenses
from ledgerlake.llm.license_terms import LICENSES, evaluate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize(("text", "expression", "labels", "restriction"), [
    (": MIT", "MIT", {"mit"}, 0.1),
    ("MIT OR GPL-3.0-only", "MIT OR GPL-3.0-only", {"mit", "gpl"}, 0.1),
    ("MIT AND GPL-3.0-only */", "MIT AND GPL-3.0-only", {"mit", "gpl"}, 0.8),
    ("MIT or Apache-2.0 and GPL-2.0", "MIT or Apache-2.0 and GPL-2.0",
     {"mit", "apache", "gpl"}, 0.1),
    ("(MIT OR Apache-2.0) AND GPL-2.0", "(MIT OR Apache-2.0) AND GPL-2.0",
     {"mit", "apache", "gpl"}, 0.8),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", "GPL-2.0 WITH Classpath-exception-2.0 AND MIT",
     {"gpl", "mit"}, 0.4),
    ("LicenseRef-Own", "LicenseRef-Own", {"licenseref-own"}, 1.0),
    ("((LGPL-2.1 OR", "((LGPL-2.1", {"lgpl"}, 0.5),
    ("(MIT AND (GPL-2.0", "(MIT AND (GPL-2.0", {"mit", "gpl"}, 0.8),
    ("MIT) and more", "MIT", {"mit"}, 0.1),
])
def test_expressions(text, expression, labels, restriction):
    found, terms = evaluate(text)
    assert (found, set(terms.labels), terms.restriction) == (expression, labels, restriction)


def test_no_expression():
    assert [evaluate(t) for t in ("", "AND MIT", ")", "( ", "?!")] == [None] * 5


def test_notices_match_a_plain_search(spark):
    texts = [
        "Released under the MIT License.", "mit\nLICENSE mit -- license", "permit license",
        "the MIT licenses", None, "", "mit", "license", "GNU Lesser General Public License",
        "a general PUBLIC license, CC BY-NC 4.0; Apache License", "ü mit license é",
        "x " * 50_000 + "apache license", "// SPDX-License-Identifier: (MIT OR MPL-2.0)\nx = 1",
        "SPDX-License-Identifier:", "SPDX-License-Identifier:\nMIT", "mit license " * 300,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)],
                                 "doc_id int, text string, notices int").repartition(2)
    phrases = {tuple(p.split()): label for label, (_, _, own) in LICENSES.items() for p in own}
    scanned = scan_licenses(docs)
    assert scanned.columns == ["doc_id", "text", "n_words", "notices", "restriction"]
    rows = {r.doc_id: r for r in scanned.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        want = [(k, " ".join(p), [label]) for k in range(len(words)) for p, label in phrases.items()
                if tuple(words[k:k + len(p)]) == p]
        got = [(n.word, n.notice, n.labels) for n in rows[i].notices if i != 12]
        assert rows[i].n_words == len(words) and sorted(got) == (sorted(want) if i != 12 else [])
    tagged = rows[12].notices[0]
    assert (tagged.word, tagged.notice, tagged.labels) == (0, "(MIT OR MPL-2.0)", ["mit", "mpl"])
    assert [rows[i].restriction for i in (0, 4, 8, 9, 12)] == [0.1, 0.0, 0.5, 0.9, 0.1]
    assert scan_licenses(docs.limit(0)).count() == 0

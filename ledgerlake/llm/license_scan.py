"""Licence notices and identifier tags in texts, found all at once by an Aho-Corasick automaton.

The automaton runs over the words of many texts in a row, in lower case and with one
blank between them, so case, punctuation and line breaks do not matter. After an
identifier tag the rest of the line is evaluated as a licence expression.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.license_terms import LICENSES, TAGS, evaluate
from ledgerlake.llm.words import Words, find_words, text_slices

RESULTS = ("n_words", "notices", "restriction")
# Bytes of a line read for one expression; no expression in use comes near.
MAX_EXPRESSION = 2_000

_NOTICE = pa.struct([("word", pa.int64()), ("notice", pa.string()),
                     ("labels", pa.list_(pa.string())), ("restriction", pa.float64())])
_FOUND = ("n_words long, notices array<struct<word: long, notice: string, labels: array<string>, "
          "restriction: double>>, restriction double")


def _automaton() -> ahocorasick.Automaton:
    """Finds phrases and tags between blanks; the value is (words, phrase, label or None)."""
    automaton = ahocorasick.Automaton()
    phrases = [(p, label) for label, (_, _, own) in LICENSES.items() for p in own]
    for phrase, label in [*phrases, *((tag, None) for tag in TAGS)]:
        automaton.add_word(f" {phrase} ", (len(phrase.split()), phrase, label))
    automaton.make_automaton()
    return automaton


def _spaced(words: Words) -> tuple[str, np.ndarray]:
    """All words, each after a blank and each text ended by a line break, and their places.

    Every byte becomes one character, which is enough to compare with ASCII phrases.
    """
    length = words.end - words.start
    begin = np.append(0, np.cumsum(length))
    ends = begin[words.first[1:]]
    letters = words.folded[words.folded != 0]
    at = np.concatenate([np.repeat(ends, 2), begin[:-1]])
    signs = np.concatenate([np.tile(np.array([32, 10], np.uint8), len(ends)),
                            np.full(len(length), 32, np.uint8)])
    text = np.insert(letters, at, signs).tobytes().decode("latin-1")
    own_text = np.searchsorted(words.first[1:], np.arange(len(length)), side="right")
    return text, begin[:-1] + np.arange(len(length)) + 2 * own_text


def _notices(automaton, words: Words, data: np.ndarray):
    """(word, number of words, notice, labels, restriction) of every notice, in text order."""
    text, places = _spaced(words)
    for end, (n, phrase, label) in automaton.iter(text):
        word = int(np.searchsorted(places, end - len(phrase) - 1))
        if label is not None:
            yield word, n, phrase, [label], LICENSES[label][0]
            continue
        rest = data[words.end[word + n - 1]:][:MAX_EXPRESSION].tobytes()
        own = words.first[np.searchsorted(words.first, word, side="right")]
        if word + n < own:
            line = rest.split(b"\n")[0].decode(errors="ignore")
            if found := evaluate(line):
                yield word, n, found[0], sorted(found[1].labels), found[1].restriction


def _strictest(notices: list[tuple]) -> float:
    """The largest restriction, without notices that are part of a longer one."""
    spans = [(w, w + n) for w, n, *_ in notices]
    ends = {}
    for first, end in spans:
        ends[end] = min(first, ends.get(end, first))
    return max((r for (w, n, _, _, r) in notices if ends[w + n] == w), default=0.0)


def _scan(texts: pa.Array, automaton) -> pa.Array:
    n_words, found = np.zeros(len(texts), np.int64), defaultdict(list)
    for row, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        n_words[row:row + len(offsets) - 1] = np.diff(words.first)
        for word, *notice in _notices(automaton, words, data):
            own = int(np.searchsorted(words.first, word, side="right")) - 1
            found[row + own].append((word - int(words.first[own]), *notice))
    notices = [[{"word": w, "notice": text, "labels": labels, "restriction": r}
                for w, _, text, labels, r in found.get(k, ())] for k in range(len(texts))]
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(notices, pa.list_(_NOTICE)),
         pa.array([_strictest(found.get(k, [])) for k in range(len(texts))], pa.float64())],
        list(RESULTS))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licence notices of each whole text.

    Adds ``n_words``, ``notices`` (word position from 0, phrase or expression, licence
    labels, restriction) and ``restriction``: how far use of the text is restricted,
    from 0 (no notice, or none that restricts) to 1 (all rights reserved, or a licence
    that is not known), by its strictest notice. A notice inside a longer one, such as
    "general public license" in "lesser general public license", is listed but does
    not count for that. NULL and empty texts have no words and no notices. Rows stay
    as they are; input columns named like a result are replaced.
    """
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, _automaton())

    kept = docs.select(F.struct(*docs.columns).alias("_in"), scan(F.col(text)).alias("_found"))
    return kept.select(*[F.col("_in")[c].alias(c) for c in docs.columns if c not in RESULTS],
                       *[F.col("_found")[c].alias(c) for c in RESULTS])

"""Benchmark passages in training documents: n-word windows looked up in a broadcast hash set."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlake.llm.words import Words, find_words, text_slices, window_hashes, window_rows
from ledgerlake.session import checkpointed

WINDOW_WORDS = 10
# Benchmark text broadcast at once; a larger benchmark is scanned for in several passes.
MAX_BROADCAST_BYTES = 32_000_000
_FILTER_BITS = 20

RANGE = StructType([StructField("first", LongType()), StructField("last", LongType())])
FOUND = {"n_words": LongType(), "hit_words": ArrayType(RANGE), "hit_items": ArrayType(StringType())}
_ARROW = {"n_words": pa.int64(), "hit_items": pa.list_(pa.string()),
          "hit_words": pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))}


class WindowSet:
    """The windows of some benchmark items: size -> sorted hashes, and hash -> texts and items."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int):
        texts: dict[int, dict[int, dict[bytes, set]]] = defaultdict(dict)
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            words = find_words(data, np.array([0, len(data)]))
            n = min(size, len(words.start))
            for i, h in enumerate(window_hashes(words.hashes, n).tolist() if n else []):
                texts[n].setdefault(h, {}).setdefault(words.text(i, n), set()).add(item)
        self.texts = dict(texts)
        self.hashes = {n: np.sort(np.fromiter(t, np.uint64, len(t))) for n, t in texts.items()}
        self.filters = {}
        for n, hashes in self.hashes.items():
            self.filters[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[n][hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """(first word, size, items) of every window of ``words`` that equals a benchmark window."""
        for n, known in self.hashes.items():
            hashes = window_hashes(words.hashes, n)
            maybe = np.flatnonzero(self.filters[n][hashes >> np.uint64(64 - _FILTER_BITS)]
                                   & window_rows(words.first, n, len(words.start)))
            at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            for i in maybe[known[at] == hashes[maybe]].tolist():
                if items := self.texts[n][int(hashes[i])].get(words.text(i, n)):
                    yield i, n, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan(batches, windows, text: str, known: bool):
    """Add or extend the FOUND columns of Arrow batches."""
    for batch in batches:
        texts = batch.column(text)
        counts = np.zeros(len(texts), np.int64)
        spans: dict[int, list] = defaultdict(list)
        items: dict[int, set] = defaultdict(set)
        for row, data, offsets in text_slices(texts):
            words = find_words(data, offsets)
            counts[row:row + len(offsets) - 1] = np.diff(words.first)
            for i, n, hit in windows.value.hits(words):
                own = int(np.searchsorted(words.first, i, side="right")) - 1
                at = i - int(words.first[own])
                spans[row + own].append((at, at + n - 1))
                items[row + own] |= hit
        if known:
            for r, (old_spans, old_items) in enumerate(zip(
                    batch.column("hit_words").to_pylist(), batch.column("hit_items").to_pylist(),
                    strict=True)):
                spans[r] += [(s["first"], s["last"]) for s in old_spans]
                items[r] |= set(old_items)
        found = {
            "n_words": counts.tolist(),
            "hit_words": [[{"first": a, "last": b} for a, b in _merged(spans[r])]
                          if r in spans else [] for r in range(len(texts))],
            "hit_items": [sorted(i for i in items[r] if i is not None)
                          if r in items else [] for r in range(len(texts))],
        }
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True)
                   if n not in FOUND}
        columns |= {n: pa.array(v, _ARROW[n]) for n, v in found.items()}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                         item: str = "item_id", item_text: str = "text",
                         size: int = WINDOW_WORDS,
                         max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages each text contains.

    Adds ``n_words``, ``hit_words`` (merged ranges of word positions, from 0,
    that lie in an occurrence of a window) and ``hit_items`` (ids, as text, of
    the items with an occurring window, sorted). A window is ``size``
    consecutive words of an item; a shorter item is one window; an item without
    words has none. Hash hits are verified on the words themselves. NULL and
    empty texts have no words; items with a NULL id mark words but are not
    listed. Input columns named like a result are replaced.

    The windows are broadcast. Beyond ``max_broadcast_bytes`` of benchmark text
    the items are split by hash and the documents scanned once for each part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"),
                             F.col(item_text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // max_broadcast_bytes + 1
    result = docs.drop(*FOUND)
    schema = StructType([*result.schema.fields, *(StructField(n, t) for n, t in FOUND.items())])
    for k in range(parts):
        part = items.where(F.pmod(F.xxhash64("text", "item"), F.lit(parts)) == k)
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], size))
        result = result.mapInArrow(partial(_scan, windows=windows, text=text, known=k > 0), schema)
        if k < parts - 1:
            result = checkpointed(result)
    return result


def n_hit_words(spans: str = "hit_words"):
    """Number of words in the ranges of ``find_benchmark_words``."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those that contain a benchmark window; columns and other rows unchanged."""
    marked = find_benchmark_words(docs, benchmark, **options)
    return marked.where(F.size("hit_words") == 0).select(*docs.columns)

"""Ranked full-text search: the best documents for each query, by rare words and short texts.

Documents are searched in groups, each inside one task. For every query word the
group has a posting list (documents and what the word adds to their scores) with a
range-maximum sparse table. A query starts with the interval of all documents. The
maxima of its words in an interval add up to a bound on every score in it; intervals
with the highest bounds are taken first, the document with the largest single part
is scored, and the intervals left and right of it follow. An interval is dropped once
its bound is below the query's last place so far, so no result is lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlake.llm.words import find_words, text_slices

# Query text searched for at once; more queries are searched in several passes.
MAX_QUERY_BYTES = 4_000_000
# Occurrences of query words that one group of documents may have before it is searched.
GROUP_WORDS = 4_000_000
_FILTER_BITS = 20
_LAST = np.iinfo(np.int64).max


class Queries:
    """Words of all queries by hash, and for each query its words and how often it has them."""

    def __init__(self, texts: list[str | None]):
        counts = []
        for text in texts:
            data = np.frombuffer((text or "").encode(), np.uint8)
            counts.append(Counter(find_words(data, np.array([0, len(data)])).hashes.tolist()))
        self.words = np.unique(np.array([h for c in counts for h in c], np.uint64))
        self.n_words = np.array([len(c) for c in counts], np.int64)
        self.word = np.searchsorted(
            self.words, np.array([h for c in counts for h in c], np.uint64))
        self.times = np.array([n for c in counts for n in c.values()], np.int64)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.words >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are query words, as places in it, and which words they are."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        word = np.minimum(np.searchsorted(self.words, hashes[at]), len(self.words) - 1)
        same = self.words[word] == hashes[at]
        return at[same], word[same]


def _found_words(batch: pa.RecordBatch, queries: Queries) -> Iterator[tuple]:
    """(first row, number of words of each text, row and word of every query word found)."""
    for row, data, offsets in text_slices(batch.column("text")):
        words = find_words(data, offsets)
        at, word = queries.find(words.hashes)
        yield row, np.diff(words.first), np.searchsorted(words.first, at, side="right") - 1, word


def _count_words(batches, queries: Queries):
    """Documents with each query word; as word -1 documents with any word, as -2 all words."""
    held = np.zeros(len(queries.words) + 2, np.int64)
    for batch in batches:
        for _, n_words, doc, word in _found_words(batch, queries):
            both = np.unique(word * len(n_words) + doc)
            held[:-2] += np.bincount(both // max(len(n_words), 1), minlength=len(held) - 2)
            held[-1] += np.count_nonzero(n_words)
            held[-2] += n_words.sum()
    word = np.append(np.arange(len(queries.words)), [-2, -1])
    yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(held)], ["word", "n"])


class Postings:
    """Posting lists of one group of documents, one after the other, with range maxima."""

    def __init__(self, word: np.ndarray, doc: np.ndarray, gains, n_docs: int):
        self.n_docs = n_docs
        self.keys, times = np.unique(word * n_docs + doc, return_counts=True)
        self.doc = self.keys % n_docs
        self.gain = gains(self.keys // n_docs, self.doc, times)
        # best[j][i]: the place of the largest gain among the 2^j from place i on.
        self.best = [np.arange(len(self.keys), dtype=np.int32)]
        ends = np.searchsorted(self.keys, np.arange(0, self.keys[-1] + 2 * n_docs, n_docs))
        for j in range(int(np.diff(ends).max()).bit_length() - 1):
            left, right = self.best[-1][:-1 << j], self.best[-1][1 << j:]
            self.best.append(np.where(self.gain[right] > self.gain[left], right, left))

    def largest(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the largest gain in each range of places; no range is empty."""
        level = np.frexp((end - first).astype(np.float64))[1] - 1
        out = np.empty(len(first), np.int64)
        for j in np.unique(level).tolist():
            own = level == j
            left, right = self.best[j][first[own]], self.best[j][end[own] - (1 << j)]
            out[own] = np.where(self.gain[right] > self.gain[left], right, left)
        return out


class Intervals:
    """Document intervals of queries: ranges of posting lists, those of one interval together."""

    def __init__(self, lists: Postings, query, owner, word, times, first, end):
        some = end > first
        owner, self.word, self.times = owner[some], word[some], times[some]
        self.first, self.end = first[some], end[some]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        self.n_words = np.diff(np.append(starts, len(owner)))
        self.query = query[owner[starts]]
        if not len(starts):
            self.bound = self.split = np.empty(0, np.int64)
            return
        at = lists.largest(self.first, self.end)
        part = lists.gain[at] * self.times
        self.bound = np.add.reduceat(part, starts)
        most = np.repeat(np.maximum.reduceat(part, starts), self.n_words)
        self.split = np.minimum.reduceat(np.where(part == most, lists.doc[at], _LAST), starts)

    def take(self, chosen: np.ndarray) -> Intervals:
        out, parts = object.__new__(Intervals), np.repeat(chosen, self.n_words)
        for name in ("query", "n_words", "bound", "split"):
            setattr(out, name, getattr(self, name)[chosen])
        for name in ("word", "times", "first", "end"):
            setattr(out, name, getattr(self, name)[parts])
        return out

    def join(self, other: Intervals) -> Intervals:
        out = object.__new__(Intervals)
        for name in vars(self):
            setattr(out, name, np.concatenate([getattr(self, name), getattr(other, name)]))
        return out


class Best:
    """The ``k`` best documents of every query so far."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.ones(n_queries, np.int64)
        self.query = self.doc_id = self.score = np.empty(0, np.int64)

    def add(self, query: np.ndarray, doc_id: np.ndarray, score: np.ndarray) -> None:
        good = score >= self.least[query]
        query = np.concatenate([self.query, query[good]])
        doc_id = np.concatenate([self.doc_id, doc_id[good]])
        score = np.concatenate([self.score, score[good]])
        order = np.lexsort((doc_id, -score, query))
        query, doc_id, score = query[order], doc_id[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.k
        self.query, self.doc_id, self.score = query[kept], doc_id[kept], score[kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]


def search_group(lists: Postings, queries: Queries, doc_ids: np.ndarray, best: Best) -> None:
    """Add the best documents of one group to ``best``."""
    query = np.arange(len(queries.n_words))
    first, end = (np.searchsorted(lists.keys, (queries.word + k) * lists.n_docs) for k in (0, 1))
    waiting = Intervals(lists, query, np.repeat(query, queries.n_words), queries.word,
                        queries.times, first, end)
    while True:
        waiting = waiting.take(waiting.bound >= best.least[waiting.query])
        if not len(waiting.query):
            return
        # Best first: of each query, the intervals that promise no less than its average.
        total = np.bincount(waiting.query, waiting.bound)
        count = np.bincount(waiting.query)
        go = waiting.bound * count[waiting.query] >= total[waiting.query] * (1 - 1e-9)
        now, waiting = waiting.take(go), waiting.take(~go)

        wanted = now.word * lists.n_docs + np.repeat(now.split, now.n_words)
        at = np.searchsorted(lists.keys, wanted)
        there = lists.keys[np.minimum(at, len(lists.keys) - 1)] == wanted
        part = np.where(there, lists.gain[np.minimum(at, len(lists.keys) - 1)] * now.times, 0)
        starts = np.cumsum(now.n_words) - now.n_words
        best.add(now.query, doc_ids[now.split], np.add.reduceat(part, starts))

        owner = np.repeat(np.arange(len(now.query)), now.n_words)
        for a, b in ((now.first, at), (at + there, now.end)):
            waiting = waiting.join(
                Intervals(lists, now.query, owner, now.word, now.times, a, b))


def _search(batches, queries: Queries, weights: np.ndarray, n_docs: int, n_all: int, k: int,
            group_words: int):
    """The ``k`` best documents of every query among those of one task."""
    best = Best(len(queries.n_words), k)
    group: list[tuple] = []

    def finish():
        sizes = np.concatenate([n for n, *_ in group])
        # Python numbers, as the product passes 64 bits in a very large corpus.
        length = np.array([25 + 75 * n * n_docs // n_all for n in sizes.tolist()], np.int64)

        def gains(word, doc, times):
            return weights[word] * (1_000_000_000 * times // (1000 * times + 8 * length[doc]))

        shift = np.cumsum([0, *(len(n) for n, *_ in group)])
        doc = np.concatenate([g[2] + s for g, s in zip(group, shift, strict=False)])
        word = np.concatenate([g[3] for g in group])
        if len(word):
            search_group(Postings(word, doc, gains, len(sizes)), queries,
                         np.concatenate([g[1] for g in group]), best)
        group.clear()

    held = 0
    for batch in batches:
        ids = batch.column("doc_id").fill_null(_LAST).to_numpy()
        for row, n_words, doc, word in _found_words(batch, queries):
            group.append((n_words, ids[row:row + len(n_words)], doc, word))
            held += len(word)
            if held >= group_words:
                finish()
                held = 0
    if group:
        finish()
    yield pa.RecordBatch.from_arrays(
        [pa.array(best.query), pa.array(best.doc_id, mask=best.doc_id == _LAST),
         pa.array(best.score)], ["query", "doc_id", "score"])


def _named(batches, ids: pa.Array, item: str):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([ids.take(batch.column("query")), *batch.columns[1:]],
                                         [item, "rank", "doc_id", "score"])


def search(docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id",
           text: str = "text", item: str = "item_id", item_text: str = "text",
           max_query_bytes: int = MAX_QUERY_BYTES, group_words: int = GROUP_WORDS) -> DataFrame:
    """The ``k`` documents that match each item's text best: (item, rank, doc_id, score).

    Words are those of ``llm.words``, compared by 64-bit hashes. A word that few of
    the documents hold weighs more, each further occurrence in a document adds less,
    and long documents need more occurrences. Scores are whole numbers; documents that
    score 0 are not listed, and equal scores are ranked by id, NULL ids last.
    ``doc_id`` must be an integer column. Repeated documents and repeated items count
    as often as they occur. NULL and empty texts match nothing.

    The documents are read twice: for statistics of the query words, then for the
    search. More than ``max_query_bytes`` of item text are searched for in parts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    schema = StructType([StructField(item, items.schema[item].dataType),
                         StructField("rank", IntegerType()), StructField("doc_id", LongType()),
                         StructField("score", LongType())])
    parts = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // max_query_bytes + 1
    result = spark.createDataFrame([], schema)
    for part in range(parts):
        own = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        queries = Queries(own.column("text").to_pylist())
        if not len(queries.words):
            continue
        counted = texts.select("text").mapInArrow(
            partial(_count_words, queries=queries), "word long, n long")
        held = dict(counted.groupBy("word").agg(F.sum("n")).collect())
        n_docs, n_all = held.get(-1, 0), held.get(-2, 0)
        if not n_docs:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                            for w in range(len(queries.words))], np.int64)
        found = texts.mapInArrow(
            partial(_search, queries=queries, weights=weights, n_docs=n_docs, n_all=n_all, k=k,
                    group_words=group_words),
            "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = own.column("item").combine_chunks()
        result = result.union(ranked.select("query", "rank", "doc_id", "score").mapInArrow(
            partial(_named, ids=ids, item=item), schema))
    return result

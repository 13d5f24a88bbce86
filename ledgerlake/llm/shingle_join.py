"""Near-duplicate documents: a similarity join on sets of word n-grams along chosen paths.

Sets are split on tokens that similar sets tend to share: the smallest token
under a seeded order is equal in two sets with a chance equal to their Jaccard
similarity. Every run splits all sets on one such token and goes on splitting
only buckets that are still large, up to a fixed depth; small buckets are compared
outright. Runs with other tokens repeat until a pair at the threshold is missed
less often than the target recall allows.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.groups import BLOCK_RECORDS, components, links_in_groups, stored, with_keys
from ledgerlake.llm.words import Words, find_words, mix, text_slices, window_hashes, window_rows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
# Smallest tokens kept for each set; they choose paths and estimate similarity.
TOKENS = 64
# One seed per token order; mixed numbers share no factor, so the orders are independent.
SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64))
# An estimate from 64 tokens is off by 0.05 (one standard deviation) at a similarity of 0.8.
ESTIMATE_MARGIN = 0.25


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with this chance, at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in a slice, sorted, and where each text's begin.

    A text of fewer than ``size`` words has one n-gram, all its words; one without
    words has none.
    """
    hashes = window_hashes(words.hashes, size)
    begins = np.flatnonzero(window_rows(words.first, size, len(words.start)))
    rows = np.searchsorted(words.first, begins, side="right") - 1
    hashes = hashes[begins]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [window_hashes(words.hashes[words.first[r]:words.first[r + 1]], int(counts[r]))[0]
             for r in short.tolist()]
    rows = np.concatenate([rows, short])
    hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    rows, hashes = rows[new], hashes[new]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def _signatures(batches, size: int):
    """Set key and smallest tokens of every text; NULL where a text has no words."""
    for batch in batches:
        keys, tokens = [], []
        for _, data, offsets in text_slices(batch.column("text")):
            hashes, begin = shingle_sets(find_words(data, offsets), size)
            full = np.flatnonzero(np.diff(begin))
            key = np.zeros(len(begin) - 1, np.uint64)
            least = np.zeros((len(begin) - 1, TOKENS), np.uint32)
            if len(full):
                at = begin[full]
                key[full] = mix(np.add.reduceat(mix(hashes), at))
                for k in range(TOKENS):
                    drawn = mix(hashes ^ SEEDS[k]) >> np.uint64(32)
                    least[full, k] = np.minimum.reduceat(drawn.astype(np.uint32), at)
            keys.append(pa.array(key.view(np.int64), mask=np.diff(begin) == 0))
            tokens += [row.tobytes() for row in least]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("doc_key"),
             pa.concat_arrays(keys) if keys else pa.array([], pa.int64()),
             pa.array(tokens, pa.binary())], ["doc_id", "doc_key", "id", "tokens"])


def _shingles(batches, size: int):
    """The whole n-gram set of every text, as bytes."""
    for batch in batches:
        sets = []
        for _, data, offsets in text_slices(batch.column("text")):
            hashes, begin = shingle_sets(find_words(data, offsets), size)
            sets += [hashes[a:b].tobytes()
                     for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(sets, pa.binary())],
                                         ["doc_key", "payload"])


def estimate_at_least(a: list, b: list, similarity: float) -> np.ndarray:
    """Which pairs share at least this part of their smallest tokens."""
    x, y = (np.frombuffer(b"".join(p), np.uint32).reshape(len(p), -1) for p in (a, b))
    same = np.zeros((len(x), len(y)), np.int16)
    for k in range(x.shape[1]):
        same += x[:, k, None] == y[None, :, k]
    return same >= similarity * x.shape[1]


def jaccard_at_least(a: list, b: list, similarity: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity, exactly.

    ``a`` and ``b`` are the same list. Only tokens found in two sets or more can
    count, and they are taken in portions, so memory stays bounded.
    """
    sets = [np.frombuffer(s, np.uint64) for s in a]
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    new = np.append(True, tokens[1:] != tokens[:-1])
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    owner, number = owner[shared], (np.cumsum(new[shared]) - 1)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        inside = slice(*np.searchsorted(number, [low, low + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[inside], number[inside] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    # Compared as whole numbers of thousandths would be; the tiny slack absorbs rounding only.
    return common >= similarity * union - 1e-6


def _buckets(sets: DataFrame, runs: int, limit: int) -> DataFrame:
    """(grp, id) of buckets that hold two sets or more, split until small or at full depth."""
    def token(k):
        return F.substring("tokens", 4 * k + 1, 4)

    nodes = sets.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias(
        "run"))
    paths = [F.xxhash64("run", F.substring("tokens", F.col("run") * 4 + 1, F.lit(4)))]
    for level in range(1, DEPTH):
        at = (F.col("run") + runs * level) % TOKENS
        paths.append(F.xxhash64(paths[-1], F.substring("tokens", at * 4 + 1, F.lit(4))))
    nodes = nodes.select("id", *[p.alias(f"path{k}") for k, p in enumerate(paths)])
    done = None
    for level in range(DEPTH):
        nodes = stored(nodes, "bucket-paths") if level == 0 else nodes
        here = f"path{level}"
        sizes = nodes.groupBy(here).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = nodes.join(sizes, here)
        last = level == DEPTH - 1
        small = sized.where(F.lit(last) | (F.col("n") <= limit)).select(
            F.col(here).alias("grp"), "id")
        done = small if done is None else done.union(small)
        nodes = sized.where(F.col("n") > limit).drop("n", here)
    return done


def _judged(docs: DataFrame, doc_id: str, text: str, size: int = SHINGLE_WORDS,
            similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The columns of ``near_documents`` and ``key_kept``: whether a row of this doc_key stays."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.xxhash64(doc_id, text).alias("doc_key"))
    signed = stored(texts.mapInArrow(
        partial(_signatures, size=size),
        f"doc_id {dict(texts.dtypes)['doc_id']}, doc_key long, id long, tokens binary").withColumn(
        "row", F.monotonically_increasing_id()), "signatures")
    sets = stored(signed.where("id IS NOT NULL").groupBy("id").agg(
        F.count(F.lit(1)).alias("weight"), F.min("doc_key").alias("doc_key"),
        F.first("tokens").alias("tokens")), "distinct-sets")

    buckets = _buckets(sets, runs_for(recall, similarity, DEPTH), BLOCK_RECORDS)
    met = stored(buckets, "buckets").join(sets.select("id", "weight", F.col("tokens").alias(
        "payload")), "id")
    proposed = components(links_in_groups(
        met, partial(estimate_at_least, similarity=similarity - ESTIMATE_MARGIN)))
    proposed = stored(proposed.join(sets.drop("tokens"), "id"), "proposed-classes")

    whole = with_keys(texts.select("doc_key", "text"), proposed.select("doc_key"), "doc_key")
    whole = whole.mapInArrow(partial(_shingles, size=size), "doc_key long, payload binary")
    members = proposed.join(whole.dropDuplicates(["doc_key"]), "doc_key").select(
        F.col("component").alias("grp"), "id", "weight", "payload")
    linked = stored(links_in_groups(stored(members, "shingle-sets"), partial(
        jaccard_at_least, similarity=similarity)), "links")

    classes = components(linked.select("id", "root"))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    known = sets.select("id", "weight").join(links, "id", "left").join(classes, "id", "left")
    judged = signed.drop("tokens").join(known, "id", "left").withColumn(
        "class", F.coalesce("component", "id", "doc_key"))
    first = judged.groupBy("class").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("last"), "doc_id", "doc_key", "row")).alias("first"))
    return judged.join(first, "class").select(
        "doc_id", "doc_key",
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        F.col("first.doc_id").alias("class_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        (F.col("doc_key") == F.col("first.doc_key")).alias("key_kept"))


def near_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   **options) -> DataFrame:
    """Every document's ``doc_id``, ``doc_key``, ``n_links``, ``class_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``similarity``. ``n_links`` counts the other rows linked
    directly, ``class_id`` is the smallest id reachable over links, and ``kept``
    marks the one row of each class that stays: the smallest id, then the smallest
    ``doc_key`` (a hash of id and text), then any one of the rows that repeat both.
    A text of fewer words counts as one n-gram; a NULL text, or one without words,
    has no links, and goes only if another row repeats its id and text. A NULL id
    ranks after all others. ``options`` are ``size``, ``similarity`` and ``recall``,
    the part of the links to find.

    Equal sets are compared once. Buckets only propose classes, from estimates with
    a margin; all pairs inside a proposed class are then compared exactly.
    """
    return _judged(docs, doc_id, text, **options).drop("key_kept")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     **options) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates; other rows unchanged."""
    dropped = stored(_judged(docs, doc_id, text, **options).where("NOT kept").select(
        F.col("doc_key").alias("_doc_key"), "key_kept").distinct(), "near-copies")
    keyed = docs.withColumn("_doc_key", F.xxhash64(doc_id, text))
    rest = with_keys(keyed, dropped.select("_doc_key"), "_doc_key", "left_anti")
    repeated = dropped.where("key_kept").select("_doc_key")
    if not repeated.isEmpty():
        rest = rest.union(with_keys(keyed, repeated, "_doc_key").select(
            keyed.columns).dropDuplicates(["_doc_key"]).select(rest.columns))
    return rest.select(*docs.columns)

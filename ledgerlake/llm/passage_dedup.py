"""Removal of passages that an earlier document already has, down to the byte.

Two texts that share a passage of 50 bytes agree on its anchor: of the 16-byte
strings inside it, the one with the smallest hash. So passages are filed by
anchor, and only passages with one anchor can be equal. Neighbouring passages of a
text with the same anchor form one context. Contexts that are equal as a whole are
settled by a sort on their hashes. Where texts begin or cease to agree, contexts
with one anchor differ but still agree in half of what surrounds it; these few are
cut out of the texts and their suffixes sorted, which brings equal passages side by
side.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ledgerlake.llm.groups import stored
from ledgerlake.llm.suffix_sort import big_words, common_prefix_at_least, suffix_order
from ledgerlake.llm.words import mix, text_slices

PASSAGE = 50
ANCHOR = 16
STARTS = PASSAGE - ANCHOR + 1
# A passage holds this many bytes before its anchor or as many after it.
SIDE = (PASSAGE - ANCHOR) // 2
# The low bits of an anchor's hash are replaced by those of the bytes before it, the low
# bits of a context's content hash by those of the bytes after its anchor.
SIDE_BITS = 20
# A context is one number: 26 bits of text hash, 31 of its start, 6 of its passages less one.
TAG_BITS, START_BITS, COUNT_BITS = 26, 31, 6
NO_ID = 2**63 - 1
# Bytes of cut-out contexts whose suffixes are sorted together.
SORT_BYTES = 4_000_000
# Positions and spans up to this size are broadcast to the texts; beyond it, texts are shuffled.
BROADCAST_BYTES = 64_000_000

_BASE = 0x9E3779B97F4A7C15


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 2**64))


def contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and number of passages of all contexts in a slice."""
    n = len(data) - PASSAGE + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    grams = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4, 8):
        grams = grams[:-size] * _power(size) + grams[size:]
    least = (grams * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[STARTS - width:STARTS - width + n])
    inside = np.ones(n, bool)
    for end in offsets[1:-1].tolist():
        inside[max(end - PASSAGE + 1, 0):end] = False
    start = np.flatnonzero(inside)
    anchor = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1])
                                   | (start[1:] != start[:-1] + 1))[:len(start)])
    first = start[new]
    count = np.diff(np.append(new, len(start)))
    # Four anchors' lengths at each end cover all bytes of the context.
    content = (anchor[new] - first).astype(np.uint64) * np.uint64(64) + count.astype(np.uint64)
    for at in (first, first + count - 1):
        for k in (0, ANCHOR, 2 * ANCHOR, PASSAGE - ANCHOR):
            content = content * _power(3) + mix(grams[at + k])

    anchor = anchor[new]
    mask = np.uint64(2**SIDE_BITS - 1)
    last = len(grams) - 1
    before, after = (mix(grams[np.clip(at, 0, last)] * _power(3) + grams[np.clip(at + 1, 0, last)])
                     & mask for at in (anchor - SIDE, anchor + ANCHOR))
    return (mix(grams[anchor]) & ~mask | before, mix(content) & ~mask | after, first, count)


def shares_side(anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which contexts agree with another one in the bytes before, or after, a common anchor."""
    mask = 2**SIDE_BITS - 1
    found = np.zeros(len(anchor), bool)
    for key in (anchor, anchor & ~mask | content & mask):
        _, number, counts = np.unique(key, return_inverse=True, return_counts=True)
        found |= counts[number] > 1
    return found


def _tag(text: Column) -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit(2**TAG_BITS - 1))


def _firsts(anchor: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Where a run of rows with one anchor and content begins, in sorted rows."""
    return np.append(True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])
                     )[:len(anchor)]


def _has_earlier(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which contexts also occur in an earlier document, in rows sorted by all three."""
    first = _firsts(anchor, content)
    return doc > doc[first][np.cumsum(first) - 1]


def _file(batches):
    """Contexts of every text as (anchor, content, doc, place).

    The anchor is NULL if an earlier document of the same slice has the context: the
    row is settled and can go to any task, so very common passages are not gathered.
    """
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        tags = batch.column("tag").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            anchor, content, first, count = contexts(data, offsets)
            own = np.searchsorted(offsets, first, side="right") - 1
            place = (((tags[row + own] << START_BITS) + first - offsets[own]) << COUNT_BITS
                     ) + count - 1
            anchor, content, doc = anchor.view(np.int64), content.view(np.int64), docs[row + own]
            order = np.lexsort((doc, content, anchor))
            settled = np.zeros(len(order), bool)
            settled[order] = _has_earlier(anchor[order], content[order], doc[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, mask=settled), pa.array(content, mask=settled), pa.array(doc),
                 pa.array(place)], ["anchor", "content", "doc", "place"])


def _settle(batches):
    """Contexts that an earlier document has (anchor NULL), and those to compare in detail.

    Rows come sorted by anchor, content and document, so the first of equal contexts
    is the earliest. Only those of its document are held, until their anchor is
    complete. Of these one is compared, and the others name its place in ``twin``. Rows
    without an anchor are settled already.
    """
    held = [np.empty(0, np.int64)] * 4
    for batch in batches:
        settled = batch.slice(0, batch.column("anchor").null_count)
        yield _marks(None, settled.column("doc"), settled.column("place"))
        batch = batch.slice(len(settled))
        if not batch.num_rows:
            continue
        rows = [np.append(h, c.to_numpy()) for h, c in zip(held, batch.columns, strict=True)]
        gone = _has_earlier(*rows[:3])
        yield _marks(None, rows[2][gone], rows[3][gone])
        rows = [c[~gone] for c in rows]
        group = rows[0] >> SIDE_BITS
        ended = np.searchsorted(group, group[-1])
        held = [c[ended:] for c in rows]
        yield _to_compare(*(c[:ended] for c in rows))
    yield _to_compare(*held)


def _to_compare(anchor, content, doc, place) -> pa.RecordBatch:
    first = _firsts(anchor, content)
    number = np.cumsum(first) - 1
    open_ = shares_side(anchor[first], content[first])[number]
    twin = pa.array(place[first][number][open_], mask=first[open_])
    return _marks(anchor[open_] >> SIDE_BITS, doc[open_], place[open_], twin)


def _marks(anchor, doc, place, twin=None) -> pa.RecordBatch:
    none = pa.nulls(len(doc), pa.int64())
    return pa.RecordBatch.from_arrays(
        [none if anchor is None else pa.array(anchor), pa.array(doc), pa.array(place),
         none if twin is None else twin], ["anchor", "doc", "place", "twin"])


def _unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of passages."""
    return ((place >> COUNT_BITS) & (2**START_BITS - 1)), (place & (2**COUNT_BITS - 1)) + 1


def _cut_out(batches):
    """The bytes of the listed contexts of every text."""
    for batch in batches:
        found = []
        for text, places, anchors, doc in zip(*(batch.column(c) for c in (
                "text", "places", "anchors", "doc")), strict=True):
            data = text.as_buffer()
            data = memoryview(data)
            places = places.values.to_numpy()
            first, count = _unpack(places)
            found += [(a, doc.as_py(), p, bytes(data[s:s + n + PASSAGE - 1])) for a, p, s, n in zip(
                anchors.values.to_pylist(), places.tolist(), first.tolist(), count.tolist(),
                strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["anchor", "doc", "place", "bytes"])


def repeated_passages(pieces: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, start) of the passages that a piece of a document with a smaller number has too.

    UTF-8 never uses the byte 255, so with one added to every byte 0 is free to part pieces.
    """
    lengths = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(1)
    words = big_words(text)
    order = suffix_order(text, words)
    piece = np.repeat(np.arange(len(pieces)), lengths)
    start = np.arange(len(text)) - begin[piece]
    order = order[start[order] <= lengths[piece[order]] - 1 - PASSAGE]
    new = np.flatnonzero(~common_prefix_at_least(words, order, PASSAGE))
    owner = docs[piece[order]]
    earliest = np.minimum.reduceat(owner, new) if len(new) else owner
    gone = np.sort(order[owner > np.repeat(earliest, np.diff(np.append(new, len(order))))])
    return piece[gone], start[gone]


def _compare(batches):
    """Passages found by suffix sorting, as (doc, place, context); rows come sorted by anchor."""
    held: list[tuple] = []
    size = 0

    def result(rows):
        docs, places = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        piece, start = repeated_passages([r[3] for r in rows], docs)
        new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1])
                                       | (start[1:] != start[:-1] + 1))[:len(piece)])
        count = np.diff(np.append(new, len(piece)))
        whole = places[piece[new]]
        # The same place, begun ``start`` bytes later and with ``count`` passages.
        place = ((whole >> COUNT_BITS) + start[new] << COUNT_BITS) + count - 1
        return pa.RecordBatch.from_arrays([pa.array(docs[piece[new]], pa.int64()),
                                           pa.array(place, pa.int64()),
                                           pa.array(whole, pa.int64())], ["doc", "place", "context"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= SORT_BYTES and row[0] != held[-1][0]:
                yield result(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield result(held)


def _merge(batches):
    """Byte ranges that the listed places cover, merged, as pairs of numbers."""
    for batch in batches:
        spans = []
        for places in batch.column("places"):
            first, count = _unpack(np.sort(places.values.to_numpy() & (
                2**(START_BITS + COUNT_BITS) - 1)))
            last = np.maximum.accumulate(first + count + PASSAGE - 1)
            new = np.flatnonzero(np.append(True, first[1:] > last[:-1]))
            spans.append(np.stack([first[new], last[np.append(new[1:], len(first)) - 1]],
                                  1).ravel())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("tag"), pa.array(spans, pa.list_(pa.int64()))],
            ["doc", "tag", "spans"])


def _remove(batches, text: str):
    for batch in batches:
        sizes, kept = [], []
        for value, spans in zip(batch.column(text), batch.column("_spans"), strict=True):
            data = memoryview(value.as_buffer()) if value.is_valid else b""
            sizes.append(len(data))
            at, parts = 0, []
            for begin, end in np.reshape(spans.values if spans.is_valid else [], (-1, 2)).tolist():
                parts.append(data[at:begin])
                at = end
            kept.append(b"".join([*parts, data[at:]]))
        n_spans = [len(s.values) // 2 if s.is_valid else 0 for s in batch.column("_spans")]
        columns = {n: c for n, c in zip(batch.schema.names, batch.columns, strict=True)
                   if n != "_spans"}
        columns |= {"n_bytes": pa.array(sizes, pa.int64()),
                    "n_removed": pa.array([s - len(k) for s, k in zip(sizes, kept, strict=True)],
                                          pa.int64()),
                    "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _join_lists(texts: DataFrame, lists: DataFrame, n_items: Column, how: str) -> DataFrame:
    """Join texts to one row of lists each, broadcast if their measured size is small.

    The first two columns of ``lists`` are the key.
    """
    size = lists.agg(F.sum(n_items * 16 + 64)).first()[0] or 0
    return texts.join(F.broadcast(lists) if size <= BROADCAST_BYTES else lists,
                      lists.columns[:2], how)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left over).

    A byte of the UTF-8 text is removed if some 50 bytes around it also occur in a
    document with a smaller id. All texts are judged as they came in, and passages
    never reach over the end of a text. ``n_spans`` counts the gaps. Repeats
    within one document, or between rows with one id, stay. A NULL id ranks after
    all others; a NULL or empty text, or one under 50 bytes, loses nothing.
    ``kept`` is binary because a passage may end inside a character. Input columns
    named like a result are replaced.
    """
    order = F.coalesce(F.col(doc_id), F.lit(NO_ID)).cast("long")
    texts = docs.select(order.alias("doc"), _tag(F.col(text)).alias("tag"),
                        F.col(text).alias("text")).where(F.octet_length("text") >= PASSAGE)
    filed = texts.mapInArrow(_file, "anchor long, content long, doc long, place long")
    filed = filed.repartition(F.coalesce(F.shiftright("anchor", SIDE_BITS),
                                         F.xxhash64("doc", "place")))
    marks = stored(filed.sortWithinPartitions("anchor", "content", "doc").mapInArrow(
        _settle, "anchor long, doc long, place long, twin long"), "passage-marks")

    tag = F.shiftright("place", START_BITS + COUNT_BITS).alias("tag")
    wanted = stored(marks.where("anchor IS NOT NULL AND twin IS NULL").groupBy("doc", tag).agg(
        F.collect_list("place").alias("places"), F.collect_list("anchor").alias("anchors")),
        "contexts-to-cut")
    pieces = _join_lists(texts, wanted, F.size("places"), "inner").mapInArrow(
        _cut_out, "anchor long, doc long, place long, bytes binary")
    found = stored(pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _compare, "doc long, place long, context long"), "passages-in-contexts")
    # What was found in a context holds, moved along, for equal ones of the same document.
    start = [F.shiftright(c, COUNT_BITS) for c in ("twin_place", "place", "context")]
    moved = F.shiftleft(start[0] + start[1] - start[2], COUNT_BITS) + F.col("place").bitwiseAND(
        F.lit(2**COUNT_BITS - 1))
    alike = found.join(marks.where("twin IS NOT NULL").select(
        "doc", F.col("twin").alias("context"), F.col("place").alias("twin_place")),
        ["doc", "context"]).select("doc", moved.alias("place"))

    settled = marks.where("anchor IS NULL").select("doc", "place")
    spans = stored(settled.union(found.select("doc", "place")).union(alike).groupBy(
        "doc", tag).agg(F.collect_list("place").alias("places")).mapInArrow(
        _merge, "doc long, tag long, spans array<long>"), "passage-spans")

    result = ["n_bytes", "n_removed", "n_spans", "kept"]
    own = docs.drop(*result)
    keyed = own.withColumns({"_doc": order, "_tag": _tag(F.col(text))})
    joined = _join_lists(keyed, spans.toDF("_doc", "_tag", "_spans"), F.size("_spans"), "left"
                         ).select(*own.columns, "_spans")
    schema = StructType([*own.schema.fields, *(StructField(n, LongType()) for n in result[:3]),
                         StructField("kept", BinaryType())])
    return joined.mapInArrow(partial(_remove, text=text), schema)

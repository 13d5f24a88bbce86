"""Links between similar records that share a group, and the classes that links form.

Shared by the near-duplicate operators. Groups of any size are compared in blocks
of bounded size, each pair of blocks a unit of work of its own, and a unit returns
at most one row for each record in it, never one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_dir

BLOCK_RECORDS = 1_000
# Keys up to this many (8 bytes each) are broadcast; beyond it a shuffle join gives the same rows.
BROADCAST_KEYS = 4_000_000

# Compares two lists of payloads and returns which pairs are linked.
Compare = Callable[[list, list], np.ndarray]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose BIGINT column ``on`` is (or, with left_anti, is not) in ``keys``.

    ``keys`` holds that one column and must be cheap to read twice.
    """
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return df.join(keys, on, how)


def _units(members: DataFrame, block: int) -> DataFrame:
    """Copies of (grp, id, weight, payload) for each pair of blocks that a record belongs to."""
    sizes = members.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / block).cast("int"))
    placed = members.join(sizes, "grp").withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return other.select(
        F.xxhash64("grp", low, high).alias("unit"),
        F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2).alias("side"),
        "id", "weight", "payload")


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of complete units from batches sorted by unit."""
    held: list[pa.RecordBatch] = []
    open_unit = None
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit").to_numpy()
        cut = int(np.searchsorted(unit, unit[-1]))
        if held and (cut or open_unit != unit[0]):
            ended = int(np.searchsorted(unit, open_unit, side="right")) if cut else 0
            yield pa.Table.from_batches([*held, batch.slice(0, ended)])
            batch, cut, held = batch.slice(ended), cut - ended, []
        if cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        open_unit = unit[-1]
    if held:
        yield pa.Table.from_batches(held)


def _roots(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """The smallest id that each record reaches over the links of a symmetric matrix."""
    roots = ids.copy()
    while True:
        least = np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
        lower = np.minimum(roots, least)
        if (lower == roots).all():
            return roots
        roots = lower


def _compare_units(batches, compare: Compare):
    for table in _whole_units(batches):
        unit, side = table.column("unit").to_numpy(), table.column("side").to_numpy()
        ids, weights = table.column("id").to_numpy(), table.column("weight").to_numpy()
        payloads = table.column("payload").to_pylist()
        bounds = np.flatnonzero(np.diff(unit, prepend=unit[0] - 1 if len(unit) else 0,
                                        append=unit[-1] + 1 if len(unit) else 0))
        found = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a < 2:
                continue
            linked = compare(payloads[a:b], payloads[a:b])
            np.fill_diagonal(linked, False)
            if side[a]:
                linked &= side[a:b, None] != side[None, a:b]
            has = linked.any(axis=1)
            if has.any():
                found.append((ids[a:b][has], _roots(ids[a:b], linked)[has],
                              (linked @ weights[a:b])[has]))
        columns = [np.concatenate(c) if found else np.empty(0, np.int64)
                   for c in (zip(*found, strict=True) if found else ((), (), ()))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["id", "root", "links"])


def links_in_groups(members: DataFrame, compare: Compare,
                    block: int = BLOCK_RECORDS) -> DataFrame:
    """Compare all records of each group: rows (id, root, links) for records with a link.

    ``members`` has grp, id, weight (all BIGINT) and payload. ``links`` adds up the
    weights of the linked records of one unit and ``root`` is the smallest id that
    is reachable inside it; a record of a group with several blocks, or of several
    groups, has several rows.
    """
    units = _units(members, block).repartition("unit").sortWithinPartitions("unit")
    return units.mapInArrow(partial(_compare_units, compare=compare),
                            "id long, root long, links long")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``edges`` (id, root): its smallest reachable id.

    Every round points each record, and then its neighbours, to the smallest
    neighbour, which halves long chains; rounds end when nothing changes. A record
    with very many neighbours stays spread over tasks: rounds use only minimums
    and joins on the record, whose large partitions Spark can split.
    """
    edges = stored(edges.where("id != root").select(
        F.greatest("id", "root").alias("id"), F.least("id", "root").alias("root")).distinct(),
        "component-edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "root"))).first()
        if state == seen:
            return edges.select("id", F.col("root").alias("component")).union(
                edges.select("root", "root").distinct())
        seen = state
        both = edges.union(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        wide = both.join(least, "id").where("root > id").select(
            F.col("root").alias("id"), F.least("least", "id").alias("root")).distinct()
        below = wide.groupBy("id").agg(F.min("root").alias("least"))
        narrow = wide.join(below, "id").select(
            F.explode(F.array(F.struct("id", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("id"), F.col("least").alias("root"))))
            .alias("e")).select("e.*").where("id != root").distinct()
        edges = stored(narrow, "component-edges")

"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations.

A rotated vector is hashed to the signed axis it lies nearest to. Random sign
flips followed by Hadamard transforms act like a random rotation at n log n cost.
Each vector is filed under the nearest axes of every table (multiprobe), and
vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.groups import components, links_in_groups, stored

SIMILARITY = 0.93
TABLES = 10
HASHES = 2
PROBES = 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` times the Hadamard matrix of their (power of two) length."""
    x, n, half = x.copy(), x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), n // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                     axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def bucket_keys(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int) -> np.ndarray:
    """Buckets of unit vectors: an array (vector, table, probe).

    A key joins the nearest axes of ``hashes`` rotations. Probe 0 is the bucket
    proper; probe k replaces the choice that was closest to another axis, the
    next closest for higher k.
    """
    size = 1 << max(x.shape[1] - 1, 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    random = np.random.default_rng(seed)
    rows = np.arange(len(x))
    keys = np.empty((len(x), tables, probes), np.int64)
    for table in range(tables):
        axes, seconds, gaps = [], [], []
        for _ in range(hashes):
            turned = x
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            reach = np.concatenate([turned, -turned], axis=1)
            near = np.argpartition(-reach, 1, axis=1)[:, :2]
            first = np.where(reach[rows, near[:, 0]] >= reach[rows, near[:, 1]], 0, 1)
            axes.append(near[rows, first])
            seconds.append(near[rows, 1 - first])
            gaps.append(reach[rows, near[rows, first]] - reach[rows, near[rows, 1 - first]])
        axes_, seconds_ = np.stack(axes, 1), np.stack(seconds, 1)
        closest = np.argsort(np.stack(gaps, 1), axis=1)
        for probe in range(probes):
            chosen = axes_.copy()
            if probe:
                swap = closest[:, probe - 1]
                chosen[rows, swap] = seconds_[rows, swap]
            key = np.full(len(x), table, np.int64)
            for h in range(hashes):
                key = key * (2 * size) + chosen[:, h]
            keys[:, table, probe] = key
    return keys


def _file(batches, dims: int, tables: int, hashes: int, probes: int, seed: int):
    for batch in batches:
        x = np.array(batch.column("vector").to_pylist(), np.float64).reshape(-1, dims)
        keys = bucket_keys(x / np.linalg.norm(x, axis=1, keepdims=True), tables, hashes, probes,
                           seed).reshape(len(x), -1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(list(keys), pa.list_(pa.int64()))], ["id", "buckets"])


def cosine_at_least(a: list, b: list, similarity: float) -> np.ndarray:
    """Which pairs of vectors have at least this cosine, in double precision."""
    x, y = (np.array(v, np.float64) for v in (a, b))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    return x @ y.T >= similarity


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label", similarity: float = SIMILARITY, tables: int = TABLES,
                 hashes: int = HASHES, probes: int = PROBES, seed: int = 0) -> DataFrame:
    """Every row's id with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if they have the same label and length and a cosine of
    at least ``similarity``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links, itself included, and
    ``kept`` marks the row that has it. A row whose vector is NULL, empty, all
    zero or holds a NULL or non-finite component, or whose label is NULL, has no
    links and is kept. Equal vectors are compared once; a row with a NULL id gets
    the component id of its class, or NULL if it is alone, and is not ``kept``
    unless alone.

    Hashing finds the classes; all pairs inside a class are then compared, so
    links that no bucket showed are counted as well.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
                          F.transform(F.col(vector).cast("array<double>"), lambda v: v + 0.0)
                          .alias("vector"))  # adding 0 turns -0.0 into 0.0
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = (F.col("label").isNotNull() & finite
              & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("id", F.when(usable, F.xxhash64("label", "vector")))
    distinct = stored(rows.where("id IS NOT NULL").groupBy("id", "label", "vector").agg(
        F.count(F.lit(1)).alias("weight")), "distinct-vectors")

    edges = None
    for (dims,) in distinct.select(F.size("vector")).distinct().collect():
        same = distinct.where(F.size("vector") == dims)
        filed = same.select("id", "vector").mapInArrow(
            partial(_file, dims=dims, tables=tables, hashes=hashes, probes=probes, seed=seed),
            "id long, buckets array<long>")
        filed = stored(filed.select("id", F.explode("buckets").alias("bucket")), "vector-buckets")
        met = filed.join(
            same.withColumnRenamed("vector", "payload"), "id").select(
            F.xxhash64("label", "bucket", F.lit(dims)).alias("grp"), "id", "weight", "payload")
        found = links_in_groups(met, partial(cosine_at_least, similarity=similarity))
        edges = found if edges is None else edges.union(found)
    if edges is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    classes = stored(components(edges.select("id", "root")), "vector-classes")
    members = distinct.join(classes, "id").select(
        F.col("component").alias("grp"), "id", "weight", F.col("vector").alias("payload"))
    links = links_in_groups(members, partial(cosine_at_least, similarity=similarity)).groupBy(
        "id").agg(F.sum("links").alias("links"))
    known = distinct.select("id", "weight").join(classes, "id", "left").join(links, "id", "left")
    judged = rows.join(known, "id", "left").withColumn(
        "class", F.coalesce("component", "id"))
    least = judged.where("class IS NOT NULL").groupBy("class").agg(
        F.min("vec_id").alias("least"))
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return judged.join(least, "class", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))

"""Mixing training sources to target weights along a tree such as domain, language, source."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import work_dir

OTHER = "*"
# Rows that share one hash range when the cut through an epoch is located.
ROWS_PER_RANGE = 4_096


@dataclass
class Node:
    """A branch of the tree: its weight among its siblings and its children by column value.

    The child named ``*`` takes all values that are not listed, NULL included.
    """

    weight: float
    children: dict[str, Node] = field(default_factory=dict)


def leaves(node: Node, path: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """Paths of the leaves that the weights can give tokens to."""
    if not node.children:
        return [path]
    return [leaf for name, child in node.children.items() if child.weight > 0
            for leaf in leaves(child, (*path, name))]


def share_budget(node: Node, budget: float, supply: dict[tuple[str, ...], float],
                 path: tuple[str, ...] = ()) -> dict[tuple[str, ...], float]:
    """Leaf -> tokens to take, never more than its ``supply``.

    A node's budget goes to its children by weight. What a child cannot supply is
    shared among its siblings by weight, again and again; only what all of them
    together cannot supply is left to the branches above.
    """
    if not node.children:
        return {path: min(budget, supply.get(path, 0.0))}
    room = {name: sum(supply.get((*path, name, *leaf), 0.0) for leaf in leaves(child))
            for name, child in node.children.items()}
    given = dict.fromkeys(node.children, 0.0)
    open_ = {n for n, c in node.children.items() if c.weight > 0 and room[n] > 0}
    left = min(budget, sum(room[n] for n in open_))
    while open_ and left > 0:
        weight = sum(node.children[n].weight for n in open_)
        full = {n for n in open_ if room[n] <= left * node.children[n].weight / weight}
        if not full:
            given |= {n: left * node.children[n].weight / weight for n in open_}
            break
        given |= {n: room[n] for n in full}
        left -= sum(room[n] for n in full)
        open_ -= full
    out: dict[tuple[str, ...], float] = {}
    for name, child in node.children.items():
        out |= share_budget(child, given[name], supply, (*path, name))
    return out


def _leaf_of(node: Node, levels: list[Column], path: tuple[str, ...] = ()) -> Column:
    """Path of the leaf that a row belongs to, joined by ``/``; NULL if the tree has none."""
    if not node.children:
        return F.lit("/".join(path))
    named = [n for n in node.children if n != OTHER]
    result = (_leaf_of(node.children[OTHER], levels[1:], (*path, OTHER))
              if OTHER in node.children else F.lit(None).cast("string"))
    for name in named:
        result = F.when(levels[0].eqNullSafe(F.lit(name)),
                        _leaf_of(node.children[name], levels[1:], (*path, name))).otherwise(result)
    return result


def mix_sources(docs: DataFrame, tree: Node, levels: list[Column], share: float = 1.0,
                max_epochs: int = 4, seed: int = 0, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Documents drawn so that the tokens of every branch follow the weights of ``tree``.

    The mixture aims at ``share`` of all tokens (words parted by white space) of the
    branches with a weight; by default it is as large as the input. A leaf may repeat its documents up to ``max_epochs`` times. Each epoch has its
    own order, seeded by ``seed``; the leaf takes whole epochs and then the
    documents at the front of the next one while they fit its budget.

    Adds ``leaf`` (path in the tree), ``epoch`` (from 0) and ``n_tokens``; a
    document taken in several epochs has a row for each. Rows outside the tree or
    under a weight of 0 are left out, as the weights say. NULL and empty texts
    have no tokens and come along with whole epochs or the front of one. Rows
    that repeat an id and text are taken together.

    The only rows that reach the driver are a few numbers for each leaf.
    """
    spark = docs.sparkSession
    marked = docs.withColumns({
        "leaf": _leaf_of(tree, levels),
        "n_tokens": F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long"),
    }).where(F.col("leaf").isNotNull())
    row_key = F.xxhash64(doc_id, text)
    sizes_path = work_dir(spark, "mix_sources")
    marked.select("leaf", "n_tokens", row_key.alias("row_key")).write.parquet(sizes_path)
    sizes = spark.read.parquet(sizes_path)

    totals = {r["leaf"]: r for r in sizes.groupBy("leaf").agg(
        F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n")).collect()}
    tokens = {leaf: totals["/".join(leaf)]["tokens"] for leaf in leaves(tree)
              if "/".join(leaf) in totals}
    budgets = share_budget(tree, share * sum(tokens.values()),
                           {leaf: float(n) * max_epochs for leaf, n in tokens.items()})
    plan = []
    for leaf, n in tokens.items():
        if n and budgets[leaf]:
            whole = min(int(budgets[leaf] // n), max_epochs)
            rest = int(budgets[leaf] - whole * n) if whole < max_epochs else 0
            plan.append(("/".join(leaf), whole, rest))
    plan_frame = spark.createDataFrame([p for p in plan if p[2]],
                                       "leaf string, whole int, rest long")

    rows = sum(r["n"] for r in totals.values())
    cuts = _cuts(sizes, plan_frame, seed, max(rows // ROWS_PER_RANGE, 1).bit_length())
    plan_frame = spark.createDataFrame(
        [(leaf, whole, cuts.get(leaf)) for leaf, whole, _ in plan],
        "leaf string, _whole int, _cut long")
    taken = marked.join(F.broadcast(plan_frame), "leaf").withColumn(
        "_last", F.when(_draw(seed, F.col("_whole"), row_key) <= F.col("_cut"), F.col("_whole"))
        .otherwise(F.col("_whole") - 1)).where(F.col("_last") >= 0)
    return taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_last")))).select(
        *[c for c in docs.columns if c not in ("leaf", "epoch", "n_tokens")],
        "leaf", "epoch", "n_tokens")


def _draw(seed: int, epoch: Column, row_key: Column) -> Column:
    """Place of a row in the seeded order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, row_key)


def _cuts(sizes: DataFrame, plan: DataFrame, seed: int, bits: int) -> dict[str, int]:
    """Leaf -> the last place in its partial epoch whose running token count fits the rest.

    Places are summed by equal hash ranges first, so that only the rows of the one
    range in which a leaf's budget ends are sorted.
    """
    placed = sizes.join(F.broadcast(plan), "leaf").withColumn(
        "place", _draw(seed, F.col("whole"), F.col("row_key"))).withColumn(
        "range", F.shiftright("place", 64 - bits))
    ranges = placed.groupBy("leaf", "rest", "range").agg(F.sum("n_tokens").alias("tokens"))
    up_to = Window.partitionBy("leaf").orderBy("range")
    ends = ranges.withColumn("total", F.sum("tokens").over(up_to)).where(
        F.col("total") > F.col("rest")).groupBy("leaf").agg(
        F.min(F.struct("range", (F.col("total") - F.col("tokens")).alias("before"))).alias("end"))
    ends = ends.select("leaf", F.col("end.range").alias("range"), "end.before")
    inside = placed.join(F.broadcast(ends), ["leaf", "range"]).withColumn(
        "total", F.col("before") + F.sum("n_tokens").over(
            Window.partitionBy("leaf").orderBy("place")))
    last = inside.groupBy("leaf", "range").agg(
        F.max(F.when(F.col("total") <= F.col("rest"), F.col("place"))).alias("place"))
    # If no row of that range fits, the epoch is cut just before the range begins.
    return {r["leaf"]: r["place"] if r["place"] is not None
            else max((r["range"] << (64 - bits)) - 1, -2**63) for r in last.collect()}

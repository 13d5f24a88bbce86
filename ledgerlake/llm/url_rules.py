"""Allow and block rules for urls, matched by a sorted sweep over prefix intervals.

A rule names a host, which covers its subdomains, and the start of a path. With
host labels reversed (``com.example``) followed by the path, every rule is a key
prefix and covers one interval of the sorted keys; two intervals are nested or
apart. A sweep over urls and rules in key order therefore needs only a stack of
the rules that are open at the current key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PATH_MARK = "\x01"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit(PATH_MARK), path)


def _sweep(keys: Iterable[tuple], stack: list[tuple]) -> Iterator[tuple]:
    """Yield (row, innermost open rule) for urls; ``stack`` holds the open rules throughout."""
    for row in keys:
        while stack and not row[0].startswith(stack[-1][0]):
            stack.pop()
        if row[1] == 0:
            stack.append(row)
        elif stack:
            yield row, stack[-1]


SWEEP_COLUMNS = ["key", "kind", "level", "host", "path", "verdict"]


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch[SWEEP_COLUMNS].itertuples(index=False, name=None)


def _carried_rules(ranged: DataFrame) -> dict[int, list[tuple]]:
    """For every key range, the rules opened in earlier ranges that still cover its first key.

    A first sweep returns one row per range (its first key and the rules open at
    its end, all prefixes of one key), so the driver sees as many small rows as
    there are ranges.
    """
    def ends(batches):
        part, first, stack = None, None, []
        for batch in batches:
            if len(batch):
                if first is None:
                    part, first = int(batch["part"].iloc[0]), batch["key"].iloc[0]
                last = batch.iloc[-1:]
                rules = batch[batch["kind"] == 0]
                for _ in _sweep(_rows([rules]), stack):
                    pass
                while stack and not last["key"].iloc[0].startswith(stack[-1][0]):
                    stack.pop()
        if first is not None:
            yield pd.DataFrame({"part": [part], "first": [first],
                                "open": [[list(map(str, r)) for r in stack]]})

    carried, stack = {}, []
    summary = ranged.mapInPandas(ends, "part long, first string, open array<array<string>>")
    for part, first, opened in sorted(map(tuple, summary.collect())):
        stack = [r for r in stack if first.startswith(r[0])]
        carried[part] = list(stack)
        stack += [(key, int(kind), int(level), *rest) for key, kind, level, *rest in opened]
    return carried


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of every url.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).
    The rule of the longest matching host wins, then the longest path; if one
    host and path has both verdicts, ``block`` wins. Without a matching rule,
    ``rule`` is NULL and ``verdict`` is ``default``. A NULL url, or one without
    ``://``, has an empty host and path. All rows are kept, repeated ones too;
    input columns named like a result are replaced.

    Every distinct host and path is looked up once for each level of its host,
    so a busy site is split over key ranges by its paths; the busiest url costs
    one lookup and its rows are only touched by the final join.
    """
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.drop("rule", "verdict")
    places = judged.select("host", "path").distinct()
    levels = places.withColumn("labels", _reversed_labels(F.col("host"))).select(
        "host", "path", "labels",
        F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("level"))
    asked = levels.select(_key(F.slice("labels", 1, F.col("level")), F.col("path")).alias("key"),
                          F.lit(1).alias("kind"), "level", "host", "path",
                          F.lit("").alias("verdict"))
    host = F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER)
    given = rules.select(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    labels = _reversed_labels(F.col("host"))
    opened = given.select(_key(labels, F.col("path")).alias("key"), F.lit(0).alias("kind"),
                          F.size(labels).alias("level"), "host", "path", "verdict")

    order = ["key", "kind", "host"]
    ranged = checkpointed(asked.unionByName(opened).repartitionByRange(*order)
                          .sortWithinPartitions(*order)
                          .withColumn("part", F.spark_partition_id().cast("long")))
    carried = _carried_rules(ranged)

    def match(batches):
        stack = None
        for batch in batches:
            if len(batch):
                if stack is None:
                    stack = list(carried.get(int(batch["part"].iloc[0]), []))
                yield _matches(batch, stack)

    found = ranged.mapInPandas(match, "host string, path string, level int, reach int, "
                                      "rule string, verdict string")
    best = found.groupBy("host", "path").agg(
        F.max(F.struct("level", "reach", "rule", "verdict")).alias("best"))
    best = best.select("host", "path", F.col("best.rule").alias("rule"),
                       F.col("best.verdict").alias("verdict"))
    return judged.join(best, ["host", "path"], "left").select(
        *judged.columns, "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def _matches(batch: pd.DataFrame, stack: list[tuple]) -> pd.DataFrame:
    """Urls of one batch with the innermost rule that covers each."""
    found = [(row[3], row[4], row[2], len(rule[4]), rule[3] + rule[4], rule[5])
             for row, rule in _sweep(_rows([batch]), stack)]
    return pd.DataFrame(found, columns=["host", "path", "level", "reach", "rule", "verdict"])

"""Language identification by rank order: frequent n-grams of a text against language profiles.

A profile lists the most frequent letter n-grams of a language in order. A text
is given the language whose profile is nearest by out-of-place distance: the sum,
over the text's own most frequent n-grams, of the difference in rank, where an
n-gram missing from the profile counts as far as the profile is long.
"""

from __future__ import annotations

from collections import defaultdict
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

PROFILE_GRAMS = 400
# Texts per language that profiles are learned from; a bounded sample is enough for ranks.
SAMPLE_PER_LANGUAGE = 3_000
UNKNOWN = "und"
# Characters counted at a time, which bounds the memory that a very long text takes.
_CHUNK = 2_000_000


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of a text's lower-cased letters, as packed codes, and their counts.

    Runs of other characters count as one blank; n-grams of a lone blank are left out.
    """
    totals: dict[int, int] | None = None
    codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    text = text or ""
    for begin in range(0, len(text), _CHUNK):
        chars = np.frombuffer(f" {text[begin:begin + _CHUNK]} ".lower().encode(
            "utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        letters = _letters()[chars]
        chars = np.where(letters, chars, 32)[np.append(True, letters[1:] | letters[:-1])]
        two = (chars[:-1] << 21) | chars[1:]
        three = (two[:-1] << 21) | chars[2:]
        codes, counts = np.unique(np.concatenate([chars[chars != 32], two, three]),
                                  return_counts=True)
        if not letters.any():
            codes, counts = codes[:0], counts[:0]
        if len(text) > _CHUNK:
            totals = totals if totals is not None else defaultdict(int)
            for code, n in zip(codes.tolist(), counts.tolist(), strict=True):
                totals[code] += n
    if totals is not None:
        codes, counts = np.array(list(totals), np.int64), np.array(list(totals.values()), np.int64)
    return codes, counts


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   n_grams: int = PROFILE_GRAMS,
                   sample: int = SAMPLE_PER_LANGUAGE) -> dict[str, list[int]]:
    """Language -> its ``n_grams`` most frequent n-grams, most frequent first.

    Rows with a NULL language or text are ignored. About ``sample`` texts of each
    language are used, chosen by a hash of the text. The result has one short
    list for each value of ``lang``.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # One row for each language, like the result; texts of a common language stay spread.
    chosen = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.col("n")) < sample).select("lang", "text")

    def count(batches):
        for batch in batches:
            totals: dict[tuple[str, int], int] = defaultdict(int)
            for name, t in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(),
                               strict=True):
                for code, n in zip(*(a.tolist() for a in gram_counts(t)), strict=True):
                    totals[name, code] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in totals], pa.string()),
                 pa.array([k[1] for k in totals], pa.int64()),
                 pa.array(totals.values(), pa.int64())], ["lang", "gram", "n"])

    grams = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_grams)
    profiles: dict[str, list[int]] = defaultdict(list)
    for name, gram, _ in sorted(best.select("lang", "gram", "rank").collect(),
                                key=lambda r: (r[0], r[2])):
        profiles[name].append(gram)
    return dict(profiles)


class Profiles:
    """Ranks of all profile n-grams by language, for lookups of many n-grams at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = range(len(profiles[name]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 (no n-gram in common) to 1."""
        codes, counts = gram_counts(text)
        if not len(codes) or not self.names:
            return UNKNOWN, 0.0
        own = codes[np.lexsort((codes, -counts))[:self.size]]
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (self.size * len(own)))


def identify_language(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
                      n_grams: int = PROFILE_GRAMS) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged from the whole text alone.

    A NULL text, or one without letters, gets ``und`` and 0; so does every text
    if there are no profiles. Equally near languages are decided by name. Input
    columns named like a result are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return kept.mapInArrow(partial(_judge, ranks=Profiles(profiles, n_grams), text=text), schema)


def _judge(batches, ranks: Profiles, text: str):
    for batch in batches:
        found = [ranks.nearest(t.as_py()) for t in batch.column(text)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([f[0] for f in found], pa.string()),
             pa.array([f[1] for f in found], pa.float64())],
            [*batch.schema.names, "lang_pred", "score"])

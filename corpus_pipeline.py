"""A training corpus from raw documents: five stages, each written as Parquet before the next.

Every stage takes the session, the documents left by the one before and the table
folder. All but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontaminate, language_rank, line_dedup, mixing, queries, shingle_join
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table

# Texts in a learned language score 0.39 and more, texts in other languages with Latin letters
# up to 0.25.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach, with that language as lang."""
    profiles = language_rank.learn_profiles(docs)
    judged = language_rank.identify_language(docs, profiles)
    known = judged.where((F.col("lang_pred") != language_rank.UNKNOWN)
                         & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that came before; those that have no line left go."""
    rest = line_dedup.drop_repeated_lines(docs).where("n_kept > 0 OR n_lines = 0")
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return shingle_join.drop_near_copies(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to target weights of domain, language and source, one row per epoch."""
    return mixing.mix_sources(docs, queries.MIXTURE, queries.mixture_levels())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixture", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

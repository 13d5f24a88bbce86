"""The training-data operators applied to whole tables: each takes the session and a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontaminate,
    language_rank,
    lexical_search,
    license_scan,
    line_dedup,
    middle_infill,
    mixing,
    passage_dedup,
    shingle_join,
    url_rules,
    vector_dedup,
)
from ledgerlake.llm.mixing import OTHER, Node
from ledgerlake.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Weights of domain, language and source. The crawl is the part of the sources whose
# number is below ten; its largest source is held down.
CRAWL_SOURCES = r"^src\d$"
MIXTURE = Node(1, {
    "crawl": Node(0.6, {
        "en": Node(0.5, {"src0": Node(0.3), OTHER: Node(0.7)}),
        "de": Node(0.2, {"src0": Node(0.3), OTHER: Node(0.7)}),
        OTHER: Node(0.3, {OTHER: Node(1)}),
    }),
    OTHER: Node(0.4, {
        "en": Node(0.4, {OTHER: Node(1)}),
        "es": Node(0.3, {OTHER: Node(1)}),
        OTHER: Node(0.3, {OTHER: Node(1)}),
    }),
})

# Licences that are counted on their own; texts that name them need a check of their terms.
COUNTED_NOTICES = ("mit license", "apache license", "general public license")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def mixture_levels() -> list:
    """Domain, language and source of a document."""
    domain = F.when(F.col("source").rlike(CRAWL_SOURCES), "crawl").otherwise("library")
    return [domain, F.col("lang"), F.col("source")]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to the weights of ``MIXTURE``, one row per epoch."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.mix_sources(docs, MIXTURE, mixture_levels())
    return mixed.select("doc_id", "lang", "source", "leaf", "epoch", "n_tokens")


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted, lines kept and a checksum of the text left of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_kept").cast("long").alias("n_kept"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, class and whether it stays, for every embedding."""
    return vector_dedup.near_vectors(read_table(spark, tables_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, class and whether it stays, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return shingle_join.near_documents(docs).drop("doc_key")


def held_out_language(doc_id: str = "doc_id"):
    """Whether a document is kept away from language profiles: every fifth by a hash of its id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0,
                      F.lit(False))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by profiles learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language_rank.learn_profiles(docs.where(~held_out_language()))
    asked = docs.select("doc_id", held_out_language().alias("held_out"), "text")
    return language_rank.identify_language(asked, profiles).drop("text")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_words(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = decontaminate.n_hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and passages removed from every document, and a checksum of the bytes left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passage_dedup.drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle text, with checksums."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    restored = middle_infill.restore_text(F.col("output"), F.col("form"))
    return middle_infill.move_middles(docs).select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"),
                                 read_table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, and where it holds the most common notices."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = F.filter("notices", lambda n: n["notice"].isin(*COUNTED_NOTICES))
    scanned = license_scan.scan_licenses(docs).withColumn("counted", counted)

    def names(notices):
        labels = F.flatten(F.transform(notices, lambda n: n["labels"]))
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scanned.select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").alias("first_word"),
        F.array_max("counted.word").alias("last_word"),
        names("counted").alias("base_labels"), names("notices").alias("labels"),
        F.col("restriction").alias("score"))

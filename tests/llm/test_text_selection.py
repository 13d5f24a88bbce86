"""Benchmark overlap, language identification, source mixtures and the whole corpus pipeline."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.decontaminate import drop_contaminated, find_benchmark_words, n_hit_words
from ledgerlake.llm.language_rank import identify_language, learn_profiles
from ledgerlake.llm.mixing import Node, mix_sources, share_budget
from ledgerlake.llm.queries import held_out_language

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("limit", [32_000_000, 60])
def test_benchmark_words_match_a_plain_scan(spark, limit):
    item = "One two three, four five SIX seven eight nine ten eleven Überzug"
    items = [(7, item), (10, "tiny é item"), (11, "tiny é item"), (12, ""), (13, None), (14, "?!")]
    texts = [item, f"x {item.upper().replace('Ü', 'ü')} y", "a TINY\té-item tiny é", None, "",
             "one two three four five six seven eight nine", f"{item} {item}", "tiny é", "item"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = find_benchmark_words(docs.withColumn("hit_items", F.lit(0)), benchmark,
                                 max_broadcast_bytes=limit).withColumn("n_hit", n_hit_words())
    for r in found.collect():
        words, hit, ids = _words(texts[r.doc_id]), set(), set()
        for i, t in items:
            own = _words(t)
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    ids.add(str(i))
        assert (r.n_words, r.n_hit, r.hit_items) == (len(words), len(hit), sorted(ids)), r.doc_id
    clean = {r.doc_id for r in drop_contaminated(docs, benchmark).collect()}
    assert clean == {3, 4, 5, 7, 8}


def test_language_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    profiles = learn_profiles(docs.where(~held_out_language()))
    judged = identify_language(docs.where(held_out_language()), profiles)
    right = judged.where("lang = lang_pred").count()
    assert right >= 0.98 * judged.count() > 0
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the",)], "text string")
    assert [r.lang_pred for r in identify_language(odd, profiles).collect()] == ["und"] * 3 + ["en"]
    nothing = learn_profiles(docs.limit(0))
    assert identify_language(odd, nothing).where("lang_pred = 'und' AND score = 0").count() == 4


def test_shortage_goes_to_siblings_before_others():
    tree = Node(1, {"a": Node(1, {"x": Node(1), "y": Node(1)}), "b": Node(1, {"z": Node(1)})})
    supply = {("a", "x"): 10.0, ("a", "y"): 500.0, ("b", "z"): 500.0}
    assert share_budget(tree, 200, supply) == {("a", "x"): 10, ("a", "y"): 90, ("b", "z"): 100}
    supply["a", "y"] = 50.0
    assert share_budget(tree, 200, supply) == {("a", "x"): 10, ("a", "y"): 50, ("b", "z"): 140}


def test_supply_under_a_weight_of_zero_does_not_count():
    tree = Node(1, {"a": Node(1, {"x": Node(1), "y": Node(0)}), "b": Node(1, {"z": Node(1)})})
    supply = {("a", "x"): 10.0, ("a", "y"): 500.0, ("b", "z"): 500.0}
    given = share_budget(tree, 200, supply)
    assert (given["a", "x"], given["b", "z"]) == (10, 190) and not given.get(("a", "y"))


def test_texts_of_languages_not_learned_are_rejected(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    # Made-up paragraphs in Finnish and Turkish.
    foreign = ["Kylmänä talviaamuna naapurin koira juoksi metsään, eikä kukaan tiennyt minne se "
               "meni. Vasta illalla lapset löysivät sen järven rannalta nukkumasta.",
               "Kasabanın küçük çarşısında her sabah taze ekmek kokusu yayılır, insanlar dükkânların "
               "önünde çay içip havadan sudan konuşurlardı."]
    added = docs.limit(2).select(
        F.explode(F.array(*map(F.lit, foreign))).alias("text"), F.lit(None).cast("string").alias("lang"),
        *[c for c in docs.columns if c not in ("text", "lang")]).select(*docs.columns)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(added), "")
    assert kept.where(F.col("text").isin(foreign)).count() == 0
    assert kept.where("lang is not null").count() >= 0.99 * docs.where("text rlike '[a-z]'").count()


def test_mixture_follows_weights_and_repeats_small_sources(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    tree = Node(1, {"big": Node(0.75), "small": Node(0.25)})
    mixed = mix_sources(docs, tree, [F.col("source")], share=0.6).collect()
    tokens = Counter()
    for r in mixed:
        tokens[r.leaf] += r.n_tokens
    total = 0.6 * sum(len(t.split()) for _, t, _ in rows)
    assert abs(tokens["big"] - 0.75 * total) <= 7 and abs(tokens["small"] - 0.25 * total) <= 7
    small = Counter(r.epoch for r in mixed if r.leaf == "small")
    assert small[0] == 400 and 0 < small[1] < 400
    assert Counter(r.doc_id for r in mixed) == Counter(r.doc_id for r in mix_sources(
        docs.repartition(7), tree, [F.col("source")], share=0.6).collect())


def test_mixture_of_odd_tables(spark):
    tree = Node(1, {"a": Node(1)})
    docs = spark.createDataFrame([(None, None, "a"), (1, "", "a"), (2, "w", None)],
                                 "doc_id int, text string, source string")
    assert mix_sources(docs, tree, [F.col("source")]).count() == 0
    assert mix_sources(docs.limit(0), tree, [F.col("source")]).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pipeline_stages_keep_the_columns(spark, tables):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(mixed.columns) and mixed.count() > 0

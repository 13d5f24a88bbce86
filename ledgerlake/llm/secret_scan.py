"""Credentials in texts: candidate strings judged by a random forest trained on labelled findings.

Any long run of credential characters is a candidate. Most are checksums, ids, file
names or long words. The forest separates them by length, character transitions,
how much of the string dictionary words cover, the path and the neighbouring words.
Features, training and scoring are DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.groups import stored
from ledgerlake.session import work_dir

MIN_LENGTH = 20
CANDIDATE = r"[A-Za-z0-9+/_=\-]{20,}"
WORDS_BEFORE, WORDS_AFTER = 3, 2
SECRET_WORDS = r"(?i)(token|secret|passw|api.?key|private.?key|credential|bearer|auth)"
HARMLESS_WORDS = r"(?i)(commit|sha\d|md5|hash|checksum|digest|uuid|revision|example|dummy|sample)"
HARMLESS_PATHS = r"(?i)(test|example|fixture|mock|\.lock|\.min\.|/dist/)"
FEATURES = ["n_chars", "transitions", "digits", "variety", "dictionary", "path", "secret_words",
            "harmless_words", "assigned", "known_form"]
# Credentials that are known by their form: cloud access keys, tokens of code hosts, chat
# and payment services, and signed web tokens.
KNOWN_FORMS = "|".join([
    r"AKIA[0-9A-Z]{16}", r"AIza[0-9A-Za-z_\-]{35}", r"gh[pousr]_[0-9A-Za-z]{36}",
    r"glpat-[0-9A-Za-z_\-]{20}", r"xox[abprs]-[0-9A-Za-z\-]{10,}", r"sk_live_[0-9A-Za-z]{24,}",
    r"eyJ[0-9A-Za-z_\-]{10,}"])
# A credential word right before an assigned value, as in "api_key = ".
ASSIGNED_SECRET = r"""(?i)(token|secret|passw(or)?d|api.?key|private.?key|credential)\W{0,4}$"""
# Places where a random string is harmless, for examples of what is no credential.
HARMLESS_PLACES = ("see the commit ", "its sha1 checksum: ", "stored under /static/")
# Labelled findings a forest is trained on at most, picked by a hash of the finding.
MAX_LABELLED = 20_000


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    path: str | None = None) -> DataFrame:
    """One row per candidate: doc_id, at (word position), candidate, before, after, path.

    A NULL or empty text has none. ``before`` and ``after`` are the neighbouring
    words joined by blanks, with the rest of the candidate's own word.
    """
    words = F.split(F.translate(text, "\n\r\t", "   "), " ")
    located = docs.select(F.col(doc_id).alias("doc_id"), words.alias("words"),
                          (F.col(path) if path else F.lit("")).cast("string").alias("path"))
    long_ = F.array_compact(F.transform("words", lambda w, i: F.when(
        F.length(w) >= MIN_LENGTH, i)))
    located = located.withColumn("places", long_).where(F.size("places") > 0)

    def around(i: Column) -> Column:
        start = F.greatest(i - WORDS_BEFORE, F.lit(0))
        return F.struct(
            i.alias("at"), F.get("words", i).alias("word"),
            F.array_join(F.slice("words", start + 1, i - start), " ").alias("before"),
            F.array_join(F.slice("words", i + 2, WORDS_AFTER), " ").alias("after"))

    near = located.select("doc_id", "path", F.explode(F.transform("places", around)).alias("w"))
    found = near.select("doc_id", "path", "w.*", F.explode(
        F.regexp_extract_all("w.word", F.lit(CANDIDATE), F.lit(0))).alias("candidate"))
    own = F.split_part(F.col("word"), F.col("candidate"), F.lit(1))
    return found.select("doc_id", "at", "candidate",
                        F.concat_ws(" ", "before", own).alias("before"), "after", "path")


def add_features(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Candidates with the FEATURES; ``dictionary`` has one lower-case ``word`` per row."""
    runs = found.select("candidate").distinct().select("candidate", F.explode(
        F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word"))
    known = runs.join(dictionary.select("word").distinct(), "word").groupBy("candidate").agg(
        F.sum(F.length("word")).alias("covered"))
    n = F.length("candidate")
    change = r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"

    def flag(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column), F.lit("")).rlike(pattern).cast("double")

    return found.join(known, "candidate", "left").withColumns({
        "n_chars": n.cast("double"),
        "transitions": F.regexp_count("candidate", F.lit(change)) / n,
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / n,
        "variety": F.size(F.array_distinct(F.split("candidate", ""))) / n,
        "dictionary": F.coalesce(F.col("covered"), F.lit(0)) / n,
        "path": flag("path", HARMLESS_PATHS),
        "secret_words": flag("before", SECRET_WORDS),
        "harmless_words": flag("before", HARMLESS_WORDS),
        "assigned": flag("before", r"""[=:]\s*["']?$"""),
        "known_form": flag("candidate", f"^({KNOWN_FORMS})$"),
    }).drop("covered")


def label_findings(found: DataFrame) -> DataFrame:
    """Candidates of ``find_candidates`` with ``is_secret`` 1, 0 or, where unsure, NULL.

    True are credentials of a known form and random strings (letters and digits mixed)
    assigned to a credential word. The latter are also put where they would be
    harmless, so that a forest learns to tell the places apart. Candidates behind a
    harmless word, such as a commit, are false.
    """
    mixed = F.col("candidate").rlike("[0-9]") & F.col("candidate").rlike("[A-Za-z]")
    known = F.col("candidate").rlike(f"^({KNOWN_FORMS})$")
    true = mixed & F.col("before").rlike(ASSIGNED_SECRET)
    label = F.when(known | true, 1).when(F.col("before").rlike(HARMLESS_WORDS), 0)
    labelled = found.withColumn("is_secret", label)
    moved = labelled.where(true & ~known).withColumns({
        "before": F.explode(F.array(*map(F.lit, HARMLESS_PLACES))), "is_secret": F.lit(0)})
    return labelled.unionByName(moved)


def train_forest(labelled: DataFrame, dictionary: DataFrame, label: str = "is_secret",
                 trees: int = 20, depth: int = 6, seed: int = 0,
                 max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """A forest fitted on labelled candidates (columns of ``find_candidates`` and ``label`` 0 or 1).

    Rows with a NULL label are ignored, and equal findings count once. Without any true
    secret there is no forest. The forest is written to the shared work folder and read
    back: a forest just fitted keeps its training data, which cannot be sent to tasks.
    """
    chosen = labelled.where(F.col(label).isNotNull()).select(
        "candidate", "before", "path", F.col(label).cast("double").alias("label")).distinct(
    ).orderBy(F.xxhash64("candidate", "before"), "candidate").limit(max_labelled)
    rows = stored(add_features(chosen, dictionary).select("label", *FEATURES), "labelled-findings")
    if rows.where("label = 1").isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    path = work_dir(rows.sparkSession, "secret-forest")
    Pipeline(stages=[vector, forest]).fit(rows).write().save(path)
    return PipelineModel.load(path)


def judge_candidates(found: DataFrame, forest: PipelineModel | None, dictionary: DataFrame,
                     threshold: float = 0.5) -> DataFrame:
    """Rows of ``find_candidates`` with their probability of being a secret, and ``is_secret``.

    ``found`` is read twice, so it should be a written table. Without a forest every
    probability is 0.
    """
    if forest is None:
        return found.select("doc_id", "at", "candidate", F.lit(0.0).alias("probability"),
                            F.lit(False).alias("is_secret"))
    chance = vector_to_array("probability").getItem(1)
    return forest.transform(add_features(found, dictionary)).select(
        "doc_id", "at", "candidate", chance.alias("probability"),
        (chance >= threshold).alias("is_secret"))


def scan_secrets(docs: DataFrame, forest: PipelineModel | None, dictionary: DataFrame,
                 doc_id: str = "doc_id", text: str = "text", path: str | None = None,
                 threshold: float = 0.5) -> DataFrame:
    """All candidates of ``docs``, judged by ``judge_candidates``; every text is read once.

    Repeated documents report their findings each; a NULL id is kept as it is.
    """
    found = stored(find_candidates(docs, doc_id, text, path), "candidates")
    return judge_candidates(found, forest, dictionary, threshold)

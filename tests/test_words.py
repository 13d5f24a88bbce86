import pyarrow.parquet as pq

from ledgerlake.plans.words import WORD_BATCHES_SCHEMA, long_strings_upper, run_long_strings_upper


def _expected(words):
    if words is None:
        return None
    return [w.upper() for w in words if w is not None and len(w) > 3]


def test_matches_brute_force(spark, tables_dir):
    table = pq.read_table(f"{tables_dir}/word_batches.parquet").to_pylist()
    want = {r["batch_id"]: _expected(r["words"]) for r in table}
    got = {r["batch_id"]: r["words"] for r in run_long_strings_upper(spark, tables_dir).collect()}
    assert got == want


def test_edge_words(spark):
    rows = [(1, ["lantern", "oak", "river", None, "moss", "ß", "gießen", "🙂🙂🙂🙂"]),
            (2, None), (3, []), (4, ["a", "  ", "    "])]
    df = spark.createDataFrame(rows, WORD_BATCHES_SCHEMA)
    got = {r["batch_id"]: r["words"] for r in long_strings_upper(df).collect()}
    assert got == {1: ["LANTERN", "RIVER", "MOSS", "GIESSEN", "🙂🙂🙂🙂"],
                   2: None, 3: [], 4: ["    "]}


def test_string_column_form(spark):
    df = spark.createDataFrame([("copper",), ("tin",), (None,), ("gießen",)], "value string")
    got = [r[0] for r in long_strings_upper(df, "value").collect()]
    assert got == ["COPPER", "GIESSEN"]

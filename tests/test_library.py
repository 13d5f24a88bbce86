import pytest

from ledgerlake.operators.ranking import number_rows
from ledgerlake.plans import library as L
from tests.sqlcheck import assert_same

CASES = [
    (L.run_author_summary, L.AUTHOR_SUMMARY_SQL),
    (L.run_library_join, L.LIBRARY_JOIN_SQL),
    (L.run_books_published_since, L.BOOKS_PUBLISHED_SINCE_SQL),
    (L.run_recent_books_by_price, L.RECENT_BOOKS_BY_PRICE_SQL),
    (L.run_books_by_genre, L.BOOKS_BY_GENRE_SQL),
    (L.run_average_price_by_author, L.AVERAGE_PRICE_BY_AUTHOR_SQL),
    (L.run_top_authors_by_revenue, L.TOP_AUTHORS_BY_REVENUE_SQL),
    (L.run_orphan_books, L.ORPHAN_BOOKS_SQL),
    (L.run_library_report, L.LIBRARY_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, tables_dir, duck_by_dir, run, sql):
    assert_same(run(spark, tables_dir), duck_by_dir(tables_dir), sql)


def test_positions_follow_price_order(spark, tables_dir):
    rows = L.run_recent_books_by_price(spark, tables_dir).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-(r["price"]) if r["price"] is not None else float("inf"), r["book_id"]) for r in rows]
    assert keys == sorted(keys)


def test_only_keys_and_prices_are_numbered(spark, tables_dir, monkeypatch):
    numbered = []

    def spy(df, order, name):
        numbered.append(df.columns)
        return number_rows(df, order, name)

    monkeypatch.setattr(L, "number_rows", spy)
    L.run_recent_books_by_price(spark, tables_dir)
    assert numbered == [["book_id", "price"]]

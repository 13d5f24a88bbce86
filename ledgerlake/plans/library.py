"""Authors and books: the joined catalogue and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from ledgerlake.functions.parse import strict_date
from ledgerlake.operators.ranking import number_rows, top_k
from ledgerlake.operators.sums import exact_mean, exact_sum
from ledgerlake.session import checkpointed
from ledgerlake.sources.tables import read_table

AUTHORS_SCHEMA = StructType([
    StructField("author_id", LongType()),
    StructField("name", StringType()),
    StructField("birth_date", DateType()),
    StructField("country", StringType()),
])

RAW_BOOKS_SCHEMA = StructType([
    StructField("book_id", LongType()),
    StructField("title", StringType()),
    StructField("author_id", LongType()),
    StructField("genre", StringType()),
    StructField("price", DoubleType()),
    StructField("publish_date", StringType()),
])

LIBRARY_COLUMNS = ["author_id", "name", "birth_date", "country", "book_id", "title", "genre",
                   "price", "publish_date"]


def read_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "authors", AUTHORS_SCHEMA)


def read_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books with the publication date parsed strictly as yyyy-MM-dd (else NULL)."""
    raw = read_table(spark, tables_dir, "books", RAW_BOOKS_SCHEMA)
    return raw.withColumn("publish_date", strict_date("publish_date"))


def library_join(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Books with their author, one copy of author_id; unmatched rows on either side vanish.

    Spark broadcasts the authors if they are small enough for the session's limit;
    otherwise adaptive execution splits the books of a very productive author.
    """
    joined = books.join(authors, "author_id", "inner")
    return joined.select(*LIBRARY_COLUMNS)


def published_since(library: DataFrame, year: int = 2000, inclusive: bool = True) -> DataFrame:
    first = year if inclusive else year + 1
    return library.filter(F.col("publish_date") >= F.make_date(F.lit(first), F.lit(1), F.lit(1)))


def recent_books_by_price(library: DataFrame, year: int = 2000) -> DataFrame:
    """Books published after ``year``, numbered by price (highest first, NULL last), then id."""
    recent = published_since(library, year, inclusive=False)
    positions = number_rows(recent.select("book_id", "price"),
                            [F.col("price").desc_nulls_last(), F.col("book_id").asc()],
                            name="position")
    return recent.join(positions.select("book_id", "position"), "book_id").select(
        "position", *LIBRARY_COLUMNS)


def books_by_genre(library: DataFrame) -> DataFrame:
    return (
        library.groupBy("genre").agg(F.count("title").alias("count"))
        .orderBy(F.col("count").desc(), F.col("genre").asc())
    )


def average_price_by_author(library: DataFrame) -> DataFrame:
    return (
        library.groupBy("author_id", "name").agg(exact_mean(F.col("price")).alias("avg_price"))
        .orderBy(F.col("avg_price").desc_nulls_last(), F.col("author_id").asc())
    )


def top_authors_by_revenue(library: DataFrame, k: int = 5) -> DataFrame:
    """Authors with the largest sum of list prices; there is no sales quantity."""
    totals = library.groupBy("author_id", "name").agg(exact_sum(F.col("price")).alias("total_price"))
    return top_k(totals, k, [F.col("total_price").desc_nulls_last(), F.col("author_id").asc()])


def author_summary(library: DataFrame) -> DataFrame:
    """Per author: books, titled books, genres, first and last publication, list-price total."""
    return library.groupBy("author_id", "name").agg(
        F.count(F.lit(1)).alias("n_books"),
        F.count("title").alias("n_titled"),
        F.count_distinct("genre").alias("n_genres"),
        F.min("publish_date").alias("first_published"),
        F.max("publish_date").alias("last_published"),
        exact_sum(F.col("price")).alias("total_price"),
    )


def orphan_books(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Books no report can show: NULL author, or an author id missing from the authors."""
    cols = ["book_id", "author_id", "title"]
    null_author = books.filter(F.col("author_id").isNull()).select(
        *cols, F.lit("null_author").alias("reason"))
    known = authors.select("author_id").filter(F.col("author_id").isNotNull()).distinct()
    unknown = books.filter(F.col("author_id").isNotNull()).select(*cols).join(
        known, "author_id", "left_anti")
    return null_author.unionByName(
        unknown.select(*cols, F.lit("unknown_author").alias("reason")))


def catalogue_figures(library: DataFrame) -> DataFrame:
    """Per-author and per-genre figures of the library report from one aggregation.

    Each joined row is fanned out to its author and its genre; one aggregation
    with map-side partials gives list-price totals and means per author and
    titled books per genre.
    """
    keys = F.array(
        F.struct(F.lit("author").alias("kind"), F.col("author_id").cast("string").alias("key"),
                 F.col("author_id").alias("author_id")),
        F.struct(F.lit("genre").alias("kind"), F.col("genre").alias("key"),
                 F.lit(None).cast("long").alias("author_id")),
    )
    fanned = library.select(F.inline(keys), "title", "price")
    return fanned.groupBy("kind", "key", "author_id").agg(
        exact_sum(F.col("price")).alias("total_price"),
        exact_mean(F.col("price")).alias("avg_price"),
        F.count("title").alias("n_titled"),
    )


def library_report(library: DataFrame, k: int = 5, since: int = 2000) -> DataFrame:
    """The library job in long form: report, key, value.

    The author and genre figures are aggregated once and checkpointed; the
    books since ``since`` are a filter over the joined rows.
    """
    figures = checkpointed(catalogue_figures(library))
    authors = figures.filter(F.col("kind") == "author")
    top = top_k(authors.select("key", "author_id", "total_price"), k,
                [F.col("total_price").desc_nulls_last(), F.col("author_id").asc()]).select(
        F.lit("top_authors").alias("report"), "key", F.col("total_price").alias("value"))
    genre = figures.filter(F.col("kind") == "genre").select(
        F.lit("books_by_genre").alias("report"), "key",
        F.col("n_titled").cast("double").alias("value"))
    avg = authors.select(F.lit("avg_price_by_author").alias("report"), "key",
                         F.col("avg_price").alias("value"))
    recent = published_since(library, since).select(
        F.lit(f"books_since_{since}").alias("report"),
        F.col("book_id").cast("string").alias("key"), F.col("price").alias("value"))
    return top.unionByName(genre).unionByName(avg).unionByName(recent)


# Runners over a folder of tables.

def _library(spark, tables_dir):
    return library_join(read_authors(spark, tables_dir), read_books(spark, tables_dir))


def run_library_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _library(spark, tables_dir)


def run_books_published_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return published_since(_library(spark, tables_dir), 2000, inclusive=True)


def run_recent_books_by_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_books_by_price(_library(spark, tables_dir))


def run_books_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_by_genre(_library(spark, tables_dir))


def run_average_price_by_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_price_by_author(_library(spark, tables_dir))


def run_top_authors_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_by_revenue(_library(spark, tables_dir))


def run_author_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_summary(_library(spark, tables_dir))


def run_orphan_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_books(read_authors(spark, tables_dir), read_books(spark, tables_dir))


def run_library_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return library_report(_library(spark, tables_dir))


# The same results stated in DuckDB SQL, over the tables ``authors`` and ``books``.

LIBRARY_JOIN_SQL = r"""
SELECT a.author_id, a.name, a.birth_date, a.country, b.book_id, b.title, b.genre, b.price,
       CASE WHEN regexp_full_match(b.publish_date, '\d{4}-\d{2}-\d{2}')
            THEN TRY_CAST(b.publish_date AS DATE) END AS publish_date
FROM authors a JOIN books b ON a.author_id = b.author_id
"""

BOOKS_PUBLISHED_SINCE_SQL = f"""
SELECT * FROM ({LIBRARY_JOIN_SQL}) l WHERE publish_date >= DATE '2000-01-01'
"""

RECENT_BOOKS_BY_PRICE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, book_id) AS BIGINT) AS position, *
FROM ({LIBRARY_JOIN_SQL}) l WHERE publish_date >= DATE '2001-01-01'
"""

BOOKS_BY_GENRE_SQL = f"""
SELECT genre, CAST(count(title) AS BIGINT) AS count FROM ({LIBRARY_JOIN_SQL}) l
GROUP BY genre ORDER BY count DESC, genre
"""

AVERAGE_PRICE_BY_AUTHOR_SQL = f"""
SELECT author_id, name, avg(price) AS avg_price FROM ({LIBRARY_JOIN_SQL}) l
GROUP BY author_id, name ORDER BY avg_price DESC NULLS LAST, author_id
"""

TOP_AUTHORS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_price DESC NULLS LAST, author_id) AS INTEGER) AS rank,
       author_id, name, total_price
FROM (SELECT author_id, name, sum(price) AS total_price FROM ({LIBRARY_JOIN_SQL}) l
      GROUP BY author_id, name) t
ORDER BY total_price DESC NULLS LAST, author_id LIMIT 5
"""

AUTHOR_SUMMARY_SQL = f"""
SELECT author_id, name, CAST(count(*) AS BIGINT) AS n_books, CAST(count(title) AS BIGINT) AS n_titled,
       CAST(count(DISTINCT genre) AS BIGINT) AS n_genres, min(publish_date) AS first_published,
       max(publish_date) AS last_published, sum(price) AS total_price
FROM ({LIBRARY_JOIN_SQL}) l GROUP BY author_id, name
"""

ORPHAN_BOOKS_SQL = """
SELECT book_id, author_id, title, 'null_author' AS reason FROM books WHERE author_id IS NULL
UNION ALL
SELECT book_id, author_id, title, 'unknown_author' FROM books b
WHERE author_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM authors a WHERE a.author_id = b.author_id)
"""

LIBRARY_REPORT_SQL = f"""
WITH l AS ({LIBRARY_JOIN_SQL})
SELECT 'top_authors' AS report, CAST(author_id AS VARCHAR) AS key, total_price AS value
FROM ({TOP_AUTHORS_BY_REVENUE_SQL}) t
UNION ALL
SELECT 'books_by_genre', genre, CAST(count(title) AS DOUBLE) FROM l GROUP BY genre
UNION ALL
SELECT 'avg_price_by_author', CAST(author_id AS VARCHAR), avg(price) FROM l GROUP BY author_id
UNION ALL
SELECT 'books_since_2000', CAST(book_id AS VARCHAR), price FROM l
WHERE publish_date >= DATE '2000-01-01'
"""

import os
import tempfile

import duckdb
import pytest

from ledgerlake.session import local_session

TABLES = [
    "houses", "web_logs", "weather", "authors", "books", "purchase_lines",
    "word_batches", "name_lines", "city_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="ledgerlake-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-tests-"))
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request):
    """The smallest tables, and a copy of them with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def duck_by_dir():
    cache = {}

    def connect(tables_dir):
        if tables_dir not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                path = os.path.join(tables_dir, f"{t}.parquet")
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
            cache[tables_dir] = con
        return cache[tables_dir]

    return connect

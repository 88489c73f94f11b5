import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session

LEDGER_TABLES = ("categories", "employees", "customers", "products", "sales_orders", "order_lines", "landing_csv")


def data_dir(scale: str) -> str:
    """A folder of test tables under $TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-test-"))
    yield session
    session.stop()


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for name in LEDGER_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(seq):
    """Rows as tuples sorted null-safely, for order-insensitive comparison."""
    return sorted((tuple(r) for r in seq), key=lambda r: tuple((x is None, str(x)) for x in r))

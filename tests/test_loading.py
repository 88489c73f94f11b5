"""Landing parse, routing, typing and loads against brute-force Python models."""

import csv

import duckdb
import pytest
from tests.conftest import data_dir, rows
from tests.loadsim import columns


def test_create_tables_is_harmless_to_existing_tables(spark):
    from ledgerline.session import run_dir
    from ledgerline.schema import LOAD_ORDER
    from ledgerline.sources.tables import create_ledger_tables

    root = run_dir(spark, "create")
    schemas = {n: spark.read.parquet(f"{data_dir('odd')}/{n}.parquet").schema for n in LOAD_ORDER}
    first = create_ledger_tables(spark, "ledger_test_db", f"{root}/wh", schemas).collect()
    assert [(r.table_name, r.column_name, r.data_type) for r in first] == [
        (n, f.name, f.dataType.simpleString()) for n in LOAD_ORDER for f in schemas[n]]
    spark.sql("INSERT INTO ledger_test_db.categories VALUES (1, 'Drinks', NULL)")
    again = create_ledger_tables(spark, "ledger_test_db", f"{root}/wh", schemas).collect()
    assert rows(first) == rows(again)
    assert spark.table("ledger_test_db.categories").count() == 1
    nullable = {(r.table_name, r.column_name): r.nullable for r in first}
    assert nullable[("order_lines", "discount")] is False and nullable[("order_lines", "arrived_at")] is True


def _landing(spark, files):
    """Landing lines of made-up files: a header, then the given lines."""
    return spark.createDataFrame(
        [(f, i, line) for f, lines in files.items() for i, line in enumerate(["a,b,c,d,e,f", *lines], 1)],
        "file_name string, line_no bigint, line string")

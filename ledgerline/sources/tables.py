"""Create the ledger tables in a catalog database from their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schema import LEDGER, LOAD_ORDER


REQUIRED_PROPERTY = "ledger.required_columns"


def create_ledger_tables(spark: SparkSession, database: str, location: str, schemas: dict[str, StructType]) -> DataFrame:
    """Create the six tables empty (Parquet, with the given ``schemas``) unless they exist.

    Parquet tables neither keep nor enforce NOT NULL, so the required columns
    are recorded as a table property, which the loaders enforce before any
    write. ``IF NOT EXISTS`` leaves an existing table and its rows untouched,
    so running the job again is harmless. Returns one row per column of each
    table as the catalog now describes it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    described = []
    for name in LOAD_ORDER:
        required = ",".join(LEDGER[name].required)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas[name])
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
            f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
        )
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()}
        recorded = set(filter(None, props.get(REQUIRED_PROPERTY, "").split(",")))
        for position, field in enumerate(spark.table(f"{database}.{name}").schema.fields, start=1):
            described.append((name, position, field.name, field.dataType.simpleString(), field.name not in recorded))
    return spark.createDataFrame(
        described, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )

"""Read the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signalyard.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def table_columns(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in TABLE_SCHEMAS[table].split(",")]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, dropping any partition columns that are not in the schema."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))
    return df.select(*table_columns(table))

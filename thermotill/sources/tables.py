"""Batch readers.

Tables are kept one per Parquet file or folder, ``<folder>/<name>.parquet``.
The receipt and weather exports also arrive as headed CSV folders; those are
read by column name, so column order is free and extra columns are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from thermotill.schemas import RECEIPT_SCHEMA, WEATHER_SCHEMA

# CSV reader options that keep a quoted empty string apart from a missing value:
# the null token is a character that never occurs in text, so only an unquoted
# empty field reads as null.  Quoted text may hold line breaks, so a file is read
# as a whole; the writers bound the rows of a file.
CSV_READ_EXACT = {"nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables, optionally pruned to ``columns``."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType | None = None, line_breaks: bool = True
) -> DataFrame:
    """Read a folder of headed CSV files, empty text and nulls told apart.

    Columns are found by name; those in ``schema`` get its types and others stay text, so
    ``01`` stays ``01`` in a text column.  A value that doesn't fit its type is null.  Without
    ``schema`` the types are inferred from the values, which costs an extra pass over the
    files.  Files known to have no ``line_breaks`` inside text can be split between tasks.
    """
    reader = spark.read.option("header", True).options(**CSV_READ_EXACT | {"multiLine": str(line_breaks).lower()})
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    rows = reader.csv(path)
    types = {field.name: field.dataType for field in schema.fields}
    return rows.select(*[F.col(f"`{name}`").try_cast(types.get(name, StringType())).alias(name) for name in rows.columns])


def read_receipts(spark: SparkSession, path: str, schema: StructType | None = RECEIPT_SCHEMA) -> DataFrame:
    """Read a folder of receipt or restaurant CSV exports; ``schema=None`` infers the types."""
    return read_csv_table(spark, path, schema)


def read_weather(spark: SparkSession, path: str, schema: StructType | None = WEATHER_SCHEMA) -> DataFrame:
    """Read a folder of weather reading CSV exports; ``schema=None`` infers the types."""
    return read_csv_table(spark, path, schema)

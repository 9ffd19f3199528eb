"""Session SQL functions: coordinate rounding, order size and geohash.

They are SQL-bodied temporary functions, so Spark inlines their bodies into the
calling plan: they are optimised and code-generated like any built-in
expression and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from thermotill.functions.sqltext import geohash_sql, size_sql, snap_sql

SQL_FUNCTION_NAMES = ("roundCoordinate", "calculateOrderSize", "geohashUDF")


def sql_function_definitions() -> dict[str, str]:
    """``CREATE`` statements of the session functions, by function name."""
    return {
        "roundCoordinate": (
            "CREATE OR REPLACE TEMPORARY FUNCTION roundCoordinate(v DOUBLE) RETURNS DOUBLE "
            f"RETURN {snap_sql('v')}"
        ),
        "calculateOrderSize": (
            "CREATE OR REPLACE TEMPORARY FUNCTION calculateOrderSize(items INT) RETURNS STRING "
            f"RETURN {size_sql('items')}"
        ),
        "geohashUDF": (
            "CREATE OR REPLACE TEMPORARY FUNCTION geohashUDF(lat DOUBLE, lng DOUBLE) RETURNS STRING "
            f"RETURN {geohash_sql('lat', 'lng', 4, 'spark')}"
        ),
    }


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``roundCoordinate``, ``calculateOrderSize`` and ``geohashUDF`` for the session."""
    for statement in sql_function_definitions().values():
        spark.sql(statement)


def _registered_functions_sql() -> str:
    from thermotill.functions.sqltext import items_sql

    return f"""
SELECT receipt_id, id, {snap_sql('lat')} AS rounded_lat, {snap_sql('lng')} AS rounded_lng,
       {size_sql(items_sql('total_cost'))} AS order_size, {geohash_sql('lat', 'lng', 4, 'duckdb')} AS geohash
FROM receipts
"""


# Reference SQL (DuckDB) for the registered functions applied to every receipt.
REGISTERED_FUNCTIONS_SQL = _registered_functions_sql()

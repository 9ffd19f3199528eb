"""Batch writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


# CSV writer options that keep text exactly as it is (the writer trims spaces by default).
# Files with line breaks inside text cannot be split when read, so each holds a bounded number of rows.
CSV_VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxRecordsPerFile": "1000000"}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with headed, unpartitioned CSV files, text kept verbatim."""
    df.write.mode("overwrite").option("header", True).options(**CSV_VERBATIM).csv(path)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("country", "city"), gather: bool = True) -> None:
    """Write Parquet partitioned by ``by``; a rerun replaces only the partitions it writes.

    Dynamic partition overwrite is set on this writer, not on the session.
    Rows are rebalanced on the partition columns first so each partition gets
    few files; adaptive execution splits a hot partition across several tasks
    instead of sending it to one.  ``gather=False`` writes rows where they are,
    for those already dealt out by the partition columns.
    """
    (
        (df.hint("rebalance", *by) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )

"""File-to-file jobs and the command line.

``python -m thermotill batch <receipts> <weather> <output> [--year Y]`` writes
the order profile as headed CSV, replacing the output folder.
``python -m thermotill streaming <source> <target> [--checkpoint C] [--once]`` flags
profile rows arriving in ``source`` and appends them to ``target``.
``python -m thermotill geohash <restaurants> <weather> <output>`` writes the
geohash enrichment as Parquet partitioned by country and city.
The mode word is matched in any letter case; batch is the default.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from thermotill.operators.enrich import DEFAULT_YEAR, drop_missing_coordinates
from thermotill.operators.geohash import geohash_enrichment
from thermotill.operators.profile import order_profile
from thermotill.schemas import PROFILE_SCHEMA
from thermotill.sources.sinks import write_csv, write_partitioned
from thermotill.sources.tables import read_csv_table, read_receipts, read_weather
from thermotill.live.jobs import start_promo_stream

PARTITION_COLUMNS = ("country", "city")


def run_batch_job(
    spark: SparkSession, receipts_path: str, weather_path: str, output_path: str, year: int = DEFAULT_YEAR
) -> None:
    """Read receipt and weather CSV folders, compute the order profile of ``year``, write headed CSV."""
    receipts = read_receipts(spark, receipts_path)
    weather = read_weather(spark, weather_path)
    write_csv(order_profile(receipts, weather, year), output_path)


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the batch job's CSV output with the profile schema."""
    return read_csv_table(spark, path, PROFILE_SCHEMA)


def export_partitioned(df: DataFrame, path: str, by: Sequence[str] = PARTITION_COLUMNS, gather: bool = True) -> None:
    """Write ``df`` as Parquet partitioned by ``by``; a rerun replaces only the partitions it writes.

    ``gather=False`` is for rows already dealt out by country and city, such as the geohash enrichment.
    """
    write_partitioned(df, path, by, gather)


def read_partitioned(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a partitioned export back with the column types and order of ``like``.

    Partition values are read as the declared types, so a city named like a
    number stays text; a null or empty city comes back as null.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def run_geohash_enrichment_job(
    spark: SparkSession,
    restaurants_path: str,
    weather_path: str,
    output_path: str,
    precision: int = 4,
    rejected_path: str | None = None,
) -> None:
    """Geohash-enrich restaurant CSV exports with weather CSV exports; write partitioned Parquet.

    Rows without coordinates cannot be placed in a cell; they are dropped, or
    written to ``rejected_path`` when it is given.
    """
    restaurants = read_receipts(spark, restaurants_path)
    weather = read_weather(spark, weather_path)
    if rejected_path:
        missing = restaurants.exceptAll(drop_missing_coordinates(restaurants))
        missing.write.mode("overwrite").parquet(rejected_path)
    export_partitioned(geohash_enrichment(restaurants, weather, precision), output_path, gather=False)


def _session(mode: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"thermotill-{mode}")
    if not SparkConf().contains("spark.master"):
        builder = builder.master("local[*]")
    return builder.getOrCreate()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Command-line entry point; returns the process exit status."""
    args = list(argv or [])
    mode = args[0].lower() if args and args[0].lower() in ("batch", "streaming", "geohash") else "batch"
    if args and args[0].lower() == mode:
        args = args[1:]
    parser = argparse.ArgumentParser(prog=f"thermotill {mode}")
    if mode == "streaming":
        parser.add_argument("source")
        parser.add_argument("target")
        parser.add_argument("--checkpoint")
        parser.add_argument("--once", action="store_true", help="process the files present, then stop")
    else:
        parser.add_argument("first")
        parser.add_argument("weather")
        parser.add_argument("output")
        parser.add_argument("--year", type=int, default=DEFAULT_YEAR)
    ns = parser.parse_args(args)
    session = spark or _session(mode)
    if mode == "streaming":
        start_promo_stream(session, ns.source, ns.target, ns.checkpoint, available_now=ns.once).awaitTermination()
    elif mode == "geohash":
        run_geohash_enrichment_job(session, ns.first, ns.weather, ns.output)
    else:
        run_batch_job(session, ns.first, ns.weather, ns.output, ns.year)
    return 0

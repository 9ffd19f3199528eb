"""Stream jobs run to completion over a folder of tables: ``job(spark, tables) -> DataFrame``.

Each function streams its input table from its files into outputs under a new
folder beneath the session's checkpoint folder, waits until every available
file is processed (``availableNow``), and reads the final result back.  The
same ``start_*`` functions run continuously in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermotill.operators.arrivals import arrival_minutes, late_receipts
from thermotill.operators.enrich import RECEIPT_COLUMNS
from thermotill.operators.sessions import service_sessions
from thermotill.schemas import PROFILE_FEED_SCHEMA, RECEIPT_ARRIVAL_SCHEMA, RECEIPT_SCHEMA, WEATHER_SCHEMA
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.tables import read_table
from thermotill.live import jobs
from thermotill.live.io import await_query, read_keyed_table, read_table_stream, start_append, start_keyed

FEED_COLUMNS = tuple(f.name for f in PROFILE_FEED_SCHEMA.fields)


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "profile_feed", PROFILE_FEED_SCHEMA)


def _receipts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "receipts", RECEIPT_SCHEMA)


def _weather_stream(spark: SparkSession, tables: str) -> DataFrame:
    return read_table_stream(spark, tables, "weather", WEATHER_SCHEMA)


def _keyed(spark: SparkSession, updates: DataFrame, label: str, *keys: str) -> str:
    base = scratch_dir(spark, label)
    await_query(start_keyed(updates, f"{base}/table", f"{base}/checkpoint", available_now=True, keys=keys))
    return f"{base}/table"


def stream_promo_flag(spark: SparkSession, tables: str) -> DataFrame:
    """The profile feed streamed through the promotion flag into headerless CSV, read back."""
    target = f"{scratch_dir(spark, 'promo')}/out"
    query = jobs.start_promo_stream(spark, "", target, feed=_feed(spark, tables), available_now=True)
    await_query(query)
    return jobs.read_promo_output(spark, target)


def stream_order_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The order profile kept current from the receipt stream against static weather."""
    base = scratch_dir(spark, "profile")
    weather = read_table(spark, tables, "weather")
    query = jobs.start_order_profile_stream(
        _receipts(spark, tables), weather, f"{base}/table", f"{base}/checkpoint", available_now=True
    )
    await_query(query)
    return jobs.read_order_profile(spark, f"{base}/table")


def stream_feed_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct streamed profile rows with their number of arrivals."""
    table = _keyed(spark, jobs.copies_updates(_feed(spark, tables).select(*FEED_COLUMNS), FEED_COLUMNS), "feed-dedup", *FEED_COLUMNS)
    return jobs.read_copies(spark, table, FEED_COLUMNS)


def stream_receipt_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct streamed receipt rows with their number of arrivals; corrections stay separate rows."""
    table = _keyed(spark, jobs.copies_updates(_receipts(spark, tables).select(*RECEIPT_COLUMNS), RECEIPT_COLUMNS), "receipt-dedup", *RECEIPT_COLUMNS)
    return jobs.read_copies(spark, table, RECEIPT_COLUMNS)


def stream_daily_promo_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per country and profile day, streamed rows and promotion rows and restaurants."""
    table = _keyed(spark, jobs.daily_promo_updates(_feed(spark, tables)), "promo-counts", "country", "date", "id")
    return jobs.read_daily_promo_counts(spark, table)


def stream_feed_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Streamed profile rows split into valid and quarantined outputs, read back together."""
    base = scratch_dir(spark, "feed-quarantine")
    query = jobs.start_feed_quarantine_stream(
        _feed(spark, tables), f"{base}/valid", f"{base}/quarantine", f"{base}/checkpoint", available_now=True
    )
    await_query(query)
    return jobs.read_feed_quarantine(spark, f"{base}/valid", f"{base}/quarantine")


def stream_receipt_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts and gross per restaurant and clock hour, from the receipt stream."""
    table = _keyed(spark, jobs.hourly_updates(_receipts(spark, tables)), "hourly", "id", "window_start")
    return read_keyed_table(spark, table, ("id", "window_start"), ("window_end", "receipts", "gross"))


def stream_city_sliding_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts and gross per city in one-hour windows every 15 minutes, from the receipt stream."""
    table = _keyed(spark, jobs.sliding_city_updates(_receipts(spark, tables)), "sliding", "country", "city", "window_start")
    return read_keyed_table(spark, table, ("country", "city", "window_start"), ("window_end", "receipts", "gross"))


def stream_hot_restaurant_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurants with five or more receipts in a clock hour, from the receipt stream."""
    base = scratch_dir(spark, "hot")
    outputs = f"{base}/counts", f"{base}/alerts"
    await_query(jobs.start_hot_restaurant_stream(_receipts(spark, tables), *outputs, f"{base}/checkpoint", available_now=True))
    return jobs.read_hot_restaurant_alerts(spark, *outputs)


def stream_service_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Service sessions per restaurant from the receipt stream's per-time totals."""
    table = _keyed(spark, jobs.receipt_time_updates(_receipts(spark, tables)), "sessions", "id", "date_time")
    events = read_keyed_table(spark, table, ("id", "date_time"), ("receipts", "gross"))
    return service_sessions(events)


def stream_weather_cell_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Per-cell daily weather statistics merged as readings arrive."""
    table = _keyed(spark, jobs.weather_cell_updates(_weather_stream(spark, tables)), "weather-upsert", "lat", "lng", "wthr_date")
    return read_keyed_table(
        spark, table, ("lat", "lng", "wthr_date"), ("n_readings", "avg_tmpr_c", "min_tmpr_c", "max_tmpr_c", "city")
    )


def stream_enriched_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """2022 receipts enriched with their cell's daily temperature as they arrive."""
    base = scratch_dir(spark, "enriched")
    weather = read_table(spark, tables, "weather")
    stream = jobs.enriched_receipt_stream(_receipts(spark, tables), weather)
    await_query(start_append(stream, f"{base}/out", f"{base}/checkpoint", available_now=True))
    return spark.read.parquet(f"{base}/out")


def stream_late_receipt_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per day, the receipts that arrived after receipts of later days, from the streamed delivery log.

    The stream only keeps counts per arrival time and receipt day, which don't depend on how
    rows fall into batches; lateness is worked out from those.
    """
    log = read_table_stream(spark, tables, "receipt_arrivals", RECEIPT_ARRIVAL_SCHEMA)
    table = _keyed(spark, arrival_minutes(log), "arrivals", "received_at", "day")
    return late_receipts(read_keyed_table(spark, table, ("received_at", "day"), ("receipts", "earliest", "latest")))


def stream_promo_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts and revenue per restaurant-day with its promotion flag, from the streamed feed and deliveries."""
    base = scratch_dir(spark, "promo-sales")
    outputs = f"{base}/days", f"{base}/sales"
    log = read_table_stream(spark, tables, "receipt_arrivals", RECEIPT_ARRIVAL_SCHEMA)
    for query in jobs.start_promo_sales_streams(_feed(spark, tables), log, *outputs, f"{base}/checkpoint", available_now=True):
        await_query(query)
    return jobs.read_promo_sales(spark, *outputs)

"""Preparing receipts and weather and joining them on day and rounded cell.

A receipt meets a reading when they share the day and the coordinates rounded
to 0.01 degree.  City and country play no part in matching and null keys never
match.  Weather is not deduplicated: two readings of one cell and day both
pair with every receipt there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermotill.functions.geo import snap
from thermotill.functions.orders import items_count, order_size, real_total_cost
from thermotill.functions.sqltext import cost_size_sql, in_year_sql, items_sql, snap_sql

# The restaurant columns, as exported and as copied onto each receipt.
RESTAURANT_COLUMNS = (
    "id",
    "franchise_id",
    "franchise_name",
    "restaurant_franchise_id",
    "country",
    "city",
    "lat",
    "lng",
)
RECEIPT_COLUMNS = RESTAURANT_COLUMNS + ("receipt_id", "total_cost", "discount", "date_time")
WEATHER_COLUMNS = ("lng", "lat", "avg_tmpr_c", "wthr_date", "city", "country")
DEFAULT_YEAR = 2022


def _year_bounds(dtype: T.DataType, year: int) -> tuple[Column, Column] | None:
    if isinstance(dtype, T.DateType):
        return F.expr(f"DATE '{year}-01-01'"), F.expr(f"DATE '{year + 1}-01-01'")
    if isinstance(dtype, T.TimestampNTZType):
        return (
            F.expr(f"TIMESTAMP_NTZ '{year}-01-01 00:00:00'"),
            F.expr(f"TIMESTAMP_NTZ '{year + 1}-01-01 00:00:00'"),
        )
    if isinstance(dtype, T.TimestampType):
        return F.expr(f"TIMESTAMP '{year}-01-01 00:00:00'"), F.expr(f"TIMESTAMP '{year + 1}-01-01 00:00:00'")
    return None


def as_date(df: DataFrame, column: str) -> Column:
    """The day of a date, timestamp or text column; text that does not parse gives null."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("date")
    return c.try_cast("timestamp").cast("date")


def filter_year(df: DataFrame, column: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Keep rows whose date or time ``column`` falls in calendar ``year``; nulls drop.

    Typed columns get a half-open range on the raw column, which Parquet scans
    receive as pushed filters; text columns are parsed first.
    """
    bounds = _year_bounds(df.schema[column].dataType, year)
    if bounds is not None:
        low, high = bounds
        return df.where((F.col(column) >= low) & (F.col(column) < high))
    day = as_date(df, column)
    return df.where((day >= F.lit(f"{year}-01-01").cast("date")) & (day < F.lit(f"{year + 1}-01-01").cast("date")))


def with_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target`` as the day of ``source``."""
    return df.withColumn(target, as_date(df, source))


def snap_coordinates(df: DataFrame, places: int = 2, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Round ``lat`` and ``lng`` in place with ties toward +infinity (see :func:`snap`)."""
    return df.withColumns({lat: snap(lat, places), lng: snap(lng, places)})


def prefix_columns(df: DataFrame, columns: Sequence[str], prefix: str = "weather_") -> DataFrame:
    """Rename ``columns`` to ``prefix + name``."""
    return df.withColumnsRenamed({c: prefix + c for c in columns})


def filter_warmer_than(df: DataFrame, celsius: float = 0.0, column: str = "avg_tmpr_c") -> DataFrame:
    """Keep rows strictly warmer than ``celsius``; equal and null drop, NaN stays."""
    return df.where(F.col(column) > F.lit(float(celsius)))


def drop_missing_coordinates(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Drop rows whose latitude or longitude is null."""
    return df.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())


def with_order_metrics(df: DataFrame, cost: str = "total_cost", discount: str = "discount") -> DataFrame:
    """Add ``items_count``, ``real_total_cost`` and ``order_size`` to receipt rows."""
    return df.withColumns(
        {"items_count": items_count(cost), "real_total_cost": real_total_cost(cost, discount)}
    ).withColumn("order_size", order_size("items_count"))


def prepare_receipts(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Receipts of ``year`` with their day in ``restaurant_date`` and coordinates snapped."""
    return snap_coordinates(with_date(filter_year(receipts, "date_time", year), "date_time", "restaurant_date"))


def prepare_weather(weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Readings of ``year`` with their day in ``weather_date`` and coordinates snapped."""
    return snap_coordinates(with_date(filter_year(weather, "wthr_date", year), "wthr_date", "weather_date"))


def join_daily_weather(receipts: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner many-to-many join of prepared receipts and prepared, prefixed weather.

    No strategy is forced: adaptive execution broadcasts the weather side only
    when its measured size is under the broadcast threshold and otherwise
    shuffles both sides, splitting skewed keys.
    """
    return receipts.join(
        weather,
        (receipts["restaurant_date"] == weather["weather_date"])
        & (receipts["lat"] == weather["weather_lat"])
        & (receipts["lng"] == weather["weather_lng"]),
        "inner",
    )


def enrich_receipts(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every receipt of ``year`` paired with every same-day reading of its cell above 0 degrees C.

    Returns one row per pair with the receipt's restaurant columns (coordinates
    snapped), ``receipt_id``, ``total_cost``, ``discount``, ``date``, the
    reading's ``avg_tmpr_c``, ``weather_country``, ``weather_city``, snapped
    ``weather_lat`` and ``weather_lng``, then ``items_count``,
    ``real_total_cost`` and ``order_size``.
    """
    r = drop_missing_coordinates(prepare_receipts(receipts.select(*RECEIPT_COLUMNS), year))
    w = prepare_weather(weather.select(*WEATHER_COLUMNS), year)
    w = filter_warmer_than(drop_missing_coordinates(w), 0.0)
    w = prefix_columns(w.drop("wthr_date"), ("country", "city", "lat", "lng"))
    joined = join_daily_weather(r, w)
    out = joined.select(
        *RESTAURANT_COLUMNS,
        "receipt_id",
        "total_cost",
        "discount",
        F.col("restaurant_date").alias("date"),
        "avg_tmpr_c",
        "weather_country",
        "weather_city",
        "weather_lat",
        "weather_lng",
    )
    return with_order_metrics(out)


def receipt_order_metrics(receipts: DataFrame) -> DataFrame:
    """Every receipt row with its estimated items, discounted cost and size; nothing filtered."""
    return with_order_metrics(
        receipts.select("receipt_id", "id", "date_time", "total_cost", "discount")
    ).select("receipt_id", "id", "date_time", "total_cost", "discount", "items_count", "real_total_cost", "order_size")


def _enriched_sql(year: int = DEFAULT_YEAR) -> str:
    r_lat, r_lng = snap_sql("r.lat"), snap_sql("r.lng")
    w_lat, w_lng = snap_sql("w.lat"), snap_sql("w.lng")
    return f"""
SELECT r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city,
       {r_lat} AS lat, {r_lng} AS lng, r.receipt_id, r.total_cost, r.discount,
       CAST(r.date_time AS DATE) AS date, w.avg_tmpr_c,
       w.country AS weather_country, w.city AS weather_city,
       {w_lat} AS weather_lat, {w_lng} AS weather_lng,
       {items_sql('r.total_cost')} AS items_count,
       r.total_cost - r.total_cost * r.discount AS real_total_cost,
       {cost_size_sql('r.total_cost')} AS order_size
FROM receipts r JOIN weather w
  ON CAST(r.date_time AS DATE) = w.wthr_date AND {r_lat} = {w_lat} AND {r_lng} = {w_lng}
WHERE {in_year_sql('r.date_time', year)} AND {in_year_sql('w.wthr_date', year, 'date')}
  AND w.avg_tmpr_c > 0
"""


# Reference SQL (DuckDB) for enrich_receipts over views ``receipts`` and ``weather``.
ENRICHED_RECEIPTS_SQL = _enriched_sql()

# Reference SQL (DuckDB) for receipt_order_metrics over view ``receipts``.
RECEIPT_ORDER_METRICS_SQL = f"""
SELECT receipt_id, id, date_time, total_cost, discount,
       {items_sql('total_cost')} AS items_count,
       total_cost - total_cost * discount AS real_total_cost,
       {cost_size_sql('total_cost')} AS order_size
FROM receipts
"""

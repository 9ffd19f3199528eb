"""The building blocks of the order-profile and geohash jobs, each run over whole tables.

Each function applies one step to the tables in ``tables`` and returns the
step's output, so a step can be inspected, timed and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.functions.geo import with_geohash
from thermotill.functions.orders import items_count, order_size, real_total_cost
from thermotill.functions.sql import register_sql_functions
from thermotill.functions.sqltext import items_sql
from thermotill.operators import enrich, geohash, profile
from thermotill.plans.jobs import export_partitioned, read_partitioned
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.sinks import write_csv
from thermotill.sources.tables import CSV_READ_EXACT, read_table


def _receipts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "receipts")


def _weather(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "weather")


def filter_year(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts dated in 2022; null dates drop."""
    return enrich.filter_year(_receipts(spark, tables), "date_time")


def derive_date(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts with ``restaurant_date``, the day of ``date_time``."""
    return enrich.with_date(_receipts(spark, tables), "date_time", "restaurant_date")


def prefix_weather_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Readings with ``country``, ``city``, ``lat`` and ``lng`` renamed with the ``weather_`` prefix."""
    return enrich.prefix_columns(_weather(spark, tables), ("country", "city", "lat", "lng"))


def filter_above_freezing(spark: SparkSession, tables: str) -> DataFrame:
    """Readings strictly above 0 degrees C (NaN stays)."""
    return enrich.filter_warmer_than(_weather(spark, tables), 0.0)


def filter_valid_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurant rows with both coordinates."""
    return enrich.drop_missing_coordinates(read_table(spark, tables, "restaurants"))


def snap_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts with ``lat`` and ``lng`` rounded to 0.01 degree, ties toward +infinity."""
    return enrich.snap_coordinates(_receipts(spark, tables))


def items_count_step(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts with ``items_count``."""
    return _receipts(spark, tables).withColumn("items_count", items_count("total_cost"))


def real_total_cost_step(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts with ``real_total_cost``."""
    return _receipts(spark, tables).withColumn("real_total_cost", real_total_cost("total_cost", "discount"))


def order_size_step(spark: SparkSession, tables: str) -> DataFrame:
    """Receipts with ``items_count`` and ``order_size``."""
    r = _receipts(spark, tables).withColumn("items_count", items_count("total_cost"))
    return r.withColumn("order_size", order_size("items_count"))


def geohash_precision(spark: SparkSession, tables: str) -> DataFrame:
    """Restaurants with geohashes of every supported length, ``geohash_1`` to ``geohash_12``."""
    r = with_geohash(read_table(spark, tables, "restaurants"), 12, out="geohash_12")
    return r.select("*", *[F.substring("geohash_12", 1, p).alias(f"geohash_{p}") for p in range(1, 12)])


def prepare_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """2022 receipts with ``restaurant_date`` and snapped coordinates."""
    return enrich.prepare_receipts(_receipts(spark, tables))


def prepare_weather(spark: SparkSession, tables: str) -> DataFrame:
    """2022 readings with ``weather_date`` and snapped coordinates."""
    return enrich.prepare_weather(_weather(spark, tables))


def join_weather_day_location(spark: SparkSession, tables: str) -> DataFrame:
    """Prepared receipts joined to prepared, prefixed readings on day and cell (all pairs)."""
    r = enrich.prepare_receipts(_receipts(spark, tables))
    w = enrich.prefix_columns(enrich.prepare_weather(_weather(spark, tables)), ("country", "city", "lat", "lng"))
    return enrich.join_daily_weather(r, w)


def order_size_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Receipt-reading pairs above 0 degrees C counted per profile key and size class."""
    enriched = enrich.enrich_receipts(_receipts(spark, tables), _weather(spark, tables))
    return profile.count_order_sizes(enriched)


def receipt_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """The order profile computed from receipt-level pairs, step by step."""
    return profile.receipt_metrics(enrich.enrich_receipts(_receipts(spark, tables), _weather(spark, tables)))


def promo_cold_drinks(spark: SparkSession, tables: str) -> DataFrame:
    """Profile feed rows with the cold-drinks promotion flag, as a batch."""
    return profile.with_cold_drinks_promo(read_table(spark, tables, "profile_feed"))


def _sql_over_receipts(spark: SparkSession, tables: str, select: str) -> DataFrame:
    import uuid

    register_sql_functions(spark)
    view = f"receipts_{uuid.uuid4().hex}"
    _receipts(spark, tables).createOrReplaceTempView(view)
    return spark.sql(f"SELECT {select} FROM {view}")


def sql_round_coordinate(spark: SparkSession, tables: str) -> DataFrame:
    """``roundCoordinate`` applied from SQL to every receipt's coordinates."""
    return _sql_over_receipts(spark, tables, "receipt_id, roundCoordinate(lat) AS lat, roundCoordinate(lng) AS lng")


def sql_order_size(spark: SparkSession, tables: str) -> DataFrame:
    """``calculateOrderSize`` applied from SQL to every receipt's item estimate."""
    return _sql_over_receipts(
        spark, tables, f"receipt_id, calculateOrderSize({items_sql('total_cost')}) AS order_size"
    )


def sql_geohash(spark: SparkSession, tables: str) -> DataFrame:
    """``geohashUDF`` applied from SQL to every receipt's coordinates."""
    return _sql_over_receipts(spark, tables, "receipt_id, geohashUDF(lat, lng) AS geohash")


def sink_csv_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """The order profile written to a CSV folder holding an earlier, partial run, and read back.

    The first write holds only the warm days; the second replaces the whole
    folder, so reading back returns each profile row exactly once.
    """
    rows = profile.order_profile(_receipts(spark, tables), _weather(spark, tables))
    path = f"{scratch_dir(spark, 'csv-sink')}/profile"
    write_csv(rows.where(F.col("avg_tmpr_c") > 25), path)
    write_csv(rows, path)
    return spark.read.schema(rows.schema).option("header", True).options(**CSV_READ_EXACT).csv(path)


def sink_parquet_partitioned(spark: SparkSession, tables: str) -> DataFrame:
    """The geohash enrichment written as Parquet partitioned by country and city, read back."""
    rows = geohash.geohash_enrichment(read_table(spark, tables, "restaurants"), _weather(spark, tables))
    path = f"{scratch_dir(spark, 'parquet-sink')}/enriched"
    export_partitioned(rows, path, gather=False)
    return read_partitioned(spark, path, rows)


def sink_dynamic_overwrite(spark: SparkSession, tables: str) -> DataFrame:
    """A rerun writing only some partitions: all partitions are read back, the rewritten ones replaced."""
    restaurants = read_table(spark, tables, "restaurants")
    rows = geohash.geohash_enrichment(restaurants, _weather(spark, tables))
    path = f"{scratch_dir(spark, 'dynamic-sink')}/enriched"
    export_partitioned(rows, path, gather=False)
    # Every restaurant with coordinates has rows, so the first country is known without them.
    first_country = enrich.drop_missing_coordinates(restaurants).agg(F.min("country")).first()[0]
    export_partitioned(rows.where(F.col("country") == first_country), path, gather=False)
    return read_partitioned(spark, path, rows)


def _reference_sql() -> dict[str, str]:
    from thermotill.functions.sqltext import cost_size_sql, geohash_sql, in_year_sql, size_sql, snap_sql

    year = in_year_sql("date_time", enrich.DEFAULT_YEAR)
    w_year = in_year_sql("wthr_date", enrich.DEFAULT_YEAR, "date")
    r_cols = "id, franchise_id, franchise_name, restaurant_franchise_id, country, city"
    prepared_r = (
        f"SELECT {r_cols}, {snap_sql('lat')} AS lat, {snap_sql('lng')} AS lng, receipt_id, total_cost, discount, "
        f"date_time, CAST(date_time AS DATE) AS restaurant_date FROM receipts WHERE {year}"
    )
    prepared_w = (
        f"SELECT {snap_sql('lng')} AS lng, {snap_sql('lat')} AS lat, avg_tmpr_c, wthr_date, city, country, "
        f"wthr_date AS weather_date FROM weather WHERE {w_year}"
    )
    g12 = geohash_sql("lat", "lng", 12, "duckdb")
    return {
        "filter_year": f"SELECT * FROM receipts WHERE {year}",
        "derive_date": "SELECT *, CAST(date_time AS DATE) AS restaurant_date FROM receipts",
        "prefix_weather_columns": (
            "SELECT lng AS weather_lng, lat AS weather_lat, avg_tmpr_c, wthr_date, city AS weather_city, "
            "country AS weather_country FROM weather"
        ),
        "filter_above_freezing": "SELECT * FROM weather WHERE avg_tmpr_c > 0",
        "filter_valid_coordinates": "SELECT * FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL",
        "snap_coordinates": (
            f"SELECT {r_cols}, {snap_sql('lat')} AS lat, {snap_sql('lng')} AS lng, receipt_id, total_cost, discount, "
            "date_time FROM receipts"
        ),
        "items_count": f"SELECT *, {items_sql('total_cost')} AS items_count FROM receipts",
        "real_total_cost": "SELECT *, total_cost - total_cost * discount AS real_total_cost FROM receipts",
        "order_size": f"SELECT *, {items_sql('total_cost')} AS items_count, {cost_size_sql('total_cost')} AS order_size FROM receipts",
        "geohash_precision": (
            f"SELECT *, " + ", ".join(f"substr({g12}, 1, {p}) AS geohash_{p}" for p in range(1, 12))
            + f" FROM (SELECT *, {g12} AS geohash_12 FROM restaurants)"
        ).replace(f"substr({g12}, 1,", "substr(geohash_12, 1,"),
        "prepare_receipts": prepared_r,
        "prepare_weather": prepared_w,
        "join_weather_day_location": (
            f"SELECT r.*, w.lng AS weather_lng, w.lat AS weather_lat, w.avg_tmpr_c, w.wthr_date, w.city AS weather_city, "
            f"w.country AS weather_country, w.weather_date FROM ({prepared_r}) r JOIN ({prepared_w}) w "
            "ON r.restaurant_date = w.weather_date AND r.lat = w.lat AND r.lng = w.lng"
        ),
        "order_size_counts": (
            "SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng, date, avg_tmpr_c, "
            "erroneous_orders_data, tiny_orders, small_orders, medium_orders, large_orders FROM ("
            + profile.ORDER_PROFILE_SQL + ") p"
        ),
        "promo_cold_drinks": "SELECT *, coalesce(avg_tmpr_c > 25E0, false) AS promo_cold_drinks FROM profile_feed",
        "sql_round_coordinate": f"SELECT receipt_id, {snap_sql('lat')} AS lat, {snap_sql('lng')} AS lng FROM receipts",
        "sql_order_size": f"SELECT receipt_id, {size_sql(items_sql('total_cost'))} AS order_size FROM receipts",
        "sql_geohash": f"SELECT receipt_id, {geohash_sql('lat', 'lng', 4, 'duckdb')} AS geohash FROM receipts",
        "sink_csv_overwrite": profile.ORDER_PROFILE_SQL,
        "sink_parquet_partitioned": (
            "SELECT id, franchise_id, franchise_name, restaurant_franchise_id, nullif(country, '') AS country, "
            "nullif(city, '') AS city, lat, lng, geohash, avg_tmpr_c, wthr_date FROM ("
            + geohash.GEOHASH_ENRICHMENT_SQL + ") g"
        ),
    }


_SQL = _reference_sql()

# Reference SQL (DuckDB) for each step, over views of its input tables.
FILTER_YEAR_SQL = _SQL["filter_year"]
DERIVE_DATE_SQL = _SQL["derive_date"]
PREFIX_WEATHER_COLUMNS_SQL = _SQL["prefix_weather_columns"]
FILTER_ABOVE_FREEZING_SQL = _SQL["filter_above_freezing"]
FILTER_VALID_COORDINATES_SQL = _SQL["filter_valid_coordinates"]
SNAP_COORDINATES_SQL = _SQL["snap_coordinates"]
ITEMS_COUNT_SQL = _SQL["items_count"]
REAL_TOTAL_COST_SQL = _SQL["real_total_cost"]
ORDER_SIZE_SQL = _SQL["order_size"]
GEOHASH_PRECISION_SQL = _SQL["geohash_precision"]
PREPARE_RECEIPTS_SQL = _SQL["prepare_receipts"]
PREPARE_WEATHER_SQL = _SQL["prepare_weather"]
JOIN_WEATHER_DAY_LOCATION_SQL = _SQL["join_weather_day_location"]
ORDER_SIZE_COUNTS_SQL = _SQL["order_size_counts"]
PROMO_COLD_DRINKS_SQL = _SQL["promo_cold_drinks"]
SQL_ROUND_COORDINATE_SQL = _SQL["sql_round_coordinate"]
SQL_ORDER_SIZE_SQL = _SQL["sql_order_size"]
SQL_GEOHASH_SQL = _SQL["sql_geohash"]
PARTITIONED_ENRICHMENT_SQL = _SQL["sink_parquet_partitioned"]
CSV_SINK_SQL = _SQL["sink_csv_overwrite"]

"""The daily order profile: receipts per size class for each restaurant, day and temperature.

For each restaurant, day of the year and matching reading above 0 degrees C,
the profile counts receipts per size class and names the most common class.
Every receipt-reading pair counts, so repeated receipts or readings count
again, and two different readings of one cell and day give two profile rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions.orders import items_count, most_popular, order_size
from thermotill.functions.sqltext import in_year_sql, items_sql, snap_sql
from thermotill.operators.enrich import (
    DEFAULT_YEAR,
    RESTAURANT_COLUMNS,
    drop_missing_coordinates,
    filter_warmer_than,
    prepare_receipts,
    prepare_weather,
)

# Count column of each size class, in output order.
SIZE_COUNT_COLUMNS = {
    "Erroneous": "erroneous_orders_data",
    "Tiny": "tiny_orders",
    "Small": "small_orders",
    "Medium": "medium_orders",
    "Large": "large_orders",
}
PROFILE_KEYS = RESTAURANT_COLUMNS + ("date", "avg_tmpr_c")
PROFILE_COLUMNS = PROFILE_KEYS + tuple(SIZE_COUNT_COLUMNS.values()) + ("most_popular_order_type",)
PROMO_THRESHOLD_C = 25.0


def count_order_sizes(df: DataFrame, keys: Sequence[str] = PROFILE_KEYS, size: str = "order_size") -> DataFrame:
    """Group by ``keys`` and count rows per size class; an empty class counts 0."""
    return df.groupBy(*keys).agg(
        *[F.count_if(F.col(size) == F.lit(label)).alias(name) for label, name in SIZE_COUNT_COLUMNS.items()]
    )


def with_most_popular_order_type(df: DataFrame) -> DataFrame:
    """Add ``most_popular_order_type``: the largest of the four valid classes, ties to the smaller class."""
    return df.withColumn(
        "most_popular_order_type", most_popular("tiny_orders", "small_orders", "medium_orders", "large_orders")
    )


def receipt_metrics(enriched: DataFrame) -> DataFrame:
    """Profile rows from receipt-level pairs (the output of ``enrich_receipts``)."""
    sized = enriched.withColumn("order_size", order_size(items_count("total_cost")))
    return with_most_popular_order_type(count_order_sizes(sized)).select(*PROFILE_COLUMNS)


def order_profile(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The order profile of ``year`` from raw receipts and readings.

    Receipts are first counted per restaurant, day, cell and size class, and
    readings per cell, day and temperature; the join then meets one row per
    restaurant-day with one row per distinct temperature, and multiplying the
    counts gives the pair counts.  Both aggregations combine map-side, so a
    restaurant holding a large share of all receipts is reduced before any
    shuffle and cannot skew the join.
    """
    r = prepare_receipts(receipts.select(*RESTAURANT_COLUMNS, "total_cost", "date_time"), year)
    r = drop_missing_coordinates(r).withColumn("order_size", order_size(items_count("total_cost")))
    per_day = count_order_sizes(r, RESTAURANT_COLUMNS + ("restaurant_date",))

    w = prepare_weather(weather.select("lat", "lng", "avg_tmpr_c", "wthr_date"), year)
    w = filter_warmer_than(drop_missing_coordinates(w), 0.0)
    readings = w.groupBy(
        F.col("weather_date").alias("restaurant_date"), "lat", "lng", "avg_tmpr_c"
    ).agg(F.count(F.lit(1)).alias("readings"))

    joined = per_day.join(readings, ["restaurant_date", "lat", "lng"], "inner")
    counts = [(F.col(name) * F.col("readings")).alias(name) for name in SIZE_COUNT_COLUMNS.values()]
    out = joined.select(*RESTAURANT_COLUMNS, F.col("restaurant_date").alias("date"), "avg_tmpr_c", *counts)
    return with_most_popular_order_type(out).select(*PROFILE_COLUMNS)


def reconcile_profiles(feed: DataFrame, receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Compare streamed profile rows with the profile recomputed from receipts and weather.

    Rows are the same when all 16 profile columns are, nulls included, so both sides meet in
    one grouping over whole rows.  Per restaurant (as text) and day: ``feed_rows``,
    ``batch_rows``, ``equal_rows``, the orders on both sides, and ``status``: ``only_feed``,
    ``only_batch``, ``equal`` or ``different``.  Repeated feed rows count once.
    """
    ids = ("id", "franchise_id", "franchise_name", "restaurant_franchise_id")
    batch = order_profile(receipts, weather, year).withColumns({name: F.col(name).cast("string") for name in ids})
    sides = feed.select(*PROFILE_COLUMNS, F.lit(1).alias("feed"), F.lit(0).alias("batch")).unionByName(
        batch.withColumns({"feed": F.lit(0), "batch": F.lit(1)})
    )
    rows = sides.groupBy(*PROFILE_COLUMNS).agg(F.max("feed").alias("feed"), F.max("batch").alias("batch"))
    orders = sum((F.coalesce(name, F.lit(0)) for name in SIZE_COUNT_COLUMNS.values()), F.lit(0))
    days = rows.groupBy("id", "date").agg(
        F.sum("feed").alias("feed_rows"),
        F.sum("batch").alias("batch_rows"),
        F.sum(F.col("feed") * F.col("batch")).alias("equal_rows"),
        F.sum(F.col("feed") * orders).alias("feed_orders"),
        F.sum(F.col("batch") * orders).alias("batch_orders"),
    )
    status = (
        F.when(F.col("batch_rows") == 0, "only_feed")
        .when(F.col("feed_rows") == 0, "only_batch")
        .when((F.col("equal_rows") == F.col("feed_rows")) & (F.col("equal_rows") == F.col("batch_rows")), "equal")
        .otherwise("different")
    )
    return days.withColumn("status", status)


def with_cold_drinks_promo(df: DataFrame, celsius: float = PROMO_THRESHOLD_C, column: str = "avg_tmpr_c") -> DataFrame:
    """Add ``promo_cold_drinks``: true strictly above ``celsius``, else false, never null (NaN is true)."""
    return df.withColumn("promo_cold_drinks", F.coalesce(F.col(column) > F.lit(float(celsius)), F.lit(False)))


def warm_day_promo_profile(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The order profile of ``year`` with the cold-drinks promotion flag the stream would add."""
    return with_cold_drinks_promo(order_profile(receipts, weather, year))


def _profile_sql(year: int = DEFAULT_YEAR, promo: bool = False) -> str:
    r_lat, r_lng = snap_sql("r.lat"), snap_sql("r.lng")
    w_lat, w_lng = snap_sql("w.lat"), snap_sql("w.lng")
    n = "e.n"
    promo_col = ", COALESCE(avg_tmpr_c > 25E0, false) AS promo_cold_drinks" if promo else ""
    return f"""
WITH e AS (
  SELECT r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city,
         {r_lat} AS lat, {r_lng} AS lng, CAST(r.date_time AS DATE) AS date, w.avg_tmpr_c,
         {items_sql('r.total_cost')} AS n
  FROM receipts r JOIN weather w
    ON CAST(r.date_time AS DATE) = w.wthr_date AND {r_lat} = {w_lat} AND {r_lng} = {w_lng}
  WHERE {in_year_sql('r.date_time', year)} AND {in_year_sql('w.wthr_date', year, 'date')}
    AND w.avg_tmpr_c > 0
), g AS (
  SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng, date, avg_tmpr_c,
         count(CASE WHEN {n} IS NULL OR {n} <= 0 THEN 1 END) AS erroneous_orders_data,
         count(CASE WHEN {n} = 1 THEN 1 END) AS tiny_orders,
         count(CASE WHEN {n} BETWEEN 2 AND 3 THEN 1 END) AS small_orders,
         count(CASE WHEN {n} BETWEEN 4 AND 10 THEN 1 END) AS medium_orders,
         count(CASE WHEN {n} > 10 THEN 1 END) AS large_orders
  FROM e GROUP BY id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng, date, avg_tmpr_c
)
SELECT *, CASE greatest(tiny_orders, small_orders, medium_orders, large_orders)
            WHEN tiny_orders THEN 'Tiny' WHEN small_orders THEN 'Small'
            WHEN medium_orders THEN 'Medium' ELSE 'Large' END AS most_popular_order_type{promo_col}
FROM g
"""


# Reference SQL (DuckDB) for order_profile over views ``receipts`` and ``weather``.
ORDER_PROFILE_SQL = _profile_sql()

# Reference SQL (DuckDB) for warm_day_promo_profile.
WARM_DAY_PROMO_PROFILE_SQL = _profile_sql(promo=True)

# Reference SQL (DuckDB) for the profile as read back from its partitioned export:
# partition values turn an empty city or country into null.
ORDER_PROFILE_EXPORT_SQL = f"""
SELECT id, franchise_id, franchise_name, restaurant_franchise_id, nullif(country, '') AS country,
       nullif(city, '') AS city, lat, lng, date, avg_tmpr_c, erroneous_orders_data, tiny_orders, small_orders,
       medium_orders, large_orders, most_popular_order_type
FROM ({ORDER_PROFILE_SQL}) p
"""


def join_key_load(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per cell and day of ``year``: receipts, readings above 0 degrees C and the pairs the profile join forms.

    ``share`` is the key's part of all pairs.  Both sides are counted per key
    before they meet, so the report costs two aggregations and a join of
    counts; it shows where the profile join is hot before it is run.
    """
    r = drop_missing_coordinates(prepare_receipts(receipts.select("lat", "lng", "date_time"), year))
    r = r.groupBy(F.col("restaurant_date").alias("day"), "lat", "lng").agg(F.count(F.lit(1)).alias("receipts"))
    w = prepare_weather(weather.select("lat", "lng", "avg_tmpr_c", "wthr_date"), year)
    w = filter_warmer_than(drop_missing_coordinates(w), 0.0)
    w = w.groupBy(F.col("weather_date").alias("day"), "lat", "lng").agg(F.count(F.lit(1)).alias("readings"))
    load = r.join(w, ["day", "lat", "lng"], "inner").withColumn("pairs", F.col("receipts") * F.col("readings"))
    total = load.agg(F.sum("pairs")).scalar()
    return load.withColumn("share", F.col("pairs") / total)


def _join_key_load_sql(year: int = DEFAULT_YEAR) -> str:
    return f"""
WITH r AS (SELECT CAST(date_time AS DATE) AS day, {snap_sql('lat')} AS lat, {snap_sql('lng')} AS lng, count(*) AS receipts
           FROM receipts WHERE {in_year_sql('date_time', year)} AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2, 3),
     w AS (SELECT wthr_date AS day, {snap_sql('lat')} AS lat, {snap_sql('lng')} AS lng, count(*) AS readings
           FROM weather WHERE {in_year_sql('wthr_date', year, 'date')} AND lat IS NOT NULL AND lng IS NOT NULL
             AND avg_tmpr_c > 0 GROUP BY 1, 2, 3),
     l AS (SELECT r.day, r.lat, r.lng, receipts, readings, receipts * readings AS pairs FROM r JOIN w USING (day, lat, lng))
SELECT *, pairs / (SELECT sum(pairs) FROM l) AS share FROM l
"""


# Reference SQL (DuckDB) for join_key_load.
JOIN_KEY_LOAD_SQL = _join_key_load_sql()

_ORDERS = " + ".join(f"coalesce({name}, 0)" for name in SIZE_COUNT_COLUMNS.values())

# Reference SQL (DuckDB) for reconcile_profiles.
RECONCILE_PROFILES_SQL = f"""
WITH b AS (SELECT * REPLACE (CAST(id AS VARCHAR) AS id, CAST(franchise_id AS VARCHAR) AS franchise_id,
                             CAST(restaurant_franchise_id AS VARCHAR) AS restaurant_franchise_id) FROM ({ORDER_PROFILE_SQL})),
     f AS (SELECT DISTINCT {', '.join(PROFILE_COLUMNS)} FROM profile_feed),
     e AS (SELECT * FROM f INTERSECT SELECT {', '.join(PROFILE_COLUMNS)} FROM b),
     a AS (SELECT id, date, 1 AS f, 0 AS b, 0 AS e, {_ORDERS} AS fo, 0 AS bo FROM f
           UNION ALL SELECT id, date, 0, 1, 0, 0, {_ORDERS} FROM b
           UNION ALL SELECT id, date, 0, 0, 1, 0, 0 FROM e),
     d AS (SELECT id, date, CAST(sum(f) AS BIGINT) AS feed_rows, CAST(sum(b) AS BIGINT) AS batch_rows, CAST(sum(e) AS BIGINT) AS equal_rows,
                  CAST(sum(fo) AS BIGINT) AS feed_orders, CAST(sum(bo) AS BIGINT) AS batch_orders FROM a GROUP BY id, date)
SELECT *, CASE WHEN batch_rows = 0 THEN 'only_feed' WHEN feed_rows = 0 THEN 'only_batch'
               WHEN equal_rows = feed_rows AND equal_rows = batch_rows THEN 'equal' ELSE 'different' END AS status
FROM d
"""

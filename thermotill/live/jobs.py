"""Stream jobs.

Each ``*_stream`` function turns an input stream into the rows a job emits;
each ``start_*`` function starts the job with a checkpoint so that a restart
neither loses nor repeats input; each ``read_*`` function reads a job's
output back as a batch DataFrame.

Stateful jobs keep no watermark: late rows must count like any other, so a
key's state is kept for as long as the job runs.  On a cluster the state
store should be the RocksDB provider, which keeps state off the heap and
checkpoints it incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermotill.functions.geo import snap
from thermotill.functions.orders import items_count, most_popular, order_size
from thermotill.operators.enrich import (
    DEFAULT_YEAR,
    RESTAURANT_COLUMNS,
    drop_missing_coordinates,
    filter_warmer_than,
    filter_year,
    prepare_receipts,
    prepare_weather,
)
from thermotill.operators.profile import PROFILE_COLUMNS, PROMO_THRESHOLD_C, SIZE_COUNT_COLUMNS, with_cold_drinks_promo
from thermotill.operators.quality import reasons
from thermotill.operators.weather import WEATHER_COLUMNS, cell_day_temperature, valid_temperature
from thermotill.schemas import PROFILE_FEED_SCHEMA, PROMO_OUTPUT_SCHEMA
from thermotill.sources.sinks import CSV_VERBATIM
from thermotill.sources.tables import CSV_READ_EXACT
from thermotill.live.io import (
    keyed_table_writer,
    read_keyed_table,
    read_stream,
    start_append,
    start_keyed,
    start_updates,
)

FEED_COLUMNS = tuple(f.name for f in PROFILE_FEED_SCHEMA.fields)


def _materialized(static: DataFrame) -> DataFrame:
    """The static side of a stream-static join, computed once into the checkpoint folder.

    Without this every micro-batch would re-run the static side's whole plan.
    """
    return static.checkpoint(eager=True)


# Promotion flag on the order-profile feed.


def start_promo_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str | None = None,
    fmt: str = "csv",
    available_now: bool = False,
    feed: DataFrame | None = None,
) -> StreamingQuery:
    """Flag each arriving profile row for the cold-drinks promotion and append it as headerless CSV.

    The source is read under the fixed 22-column schema; ``feed`` may be given
    instead as an already declared stream.  The checkpoint defaults to
    ``<target>/checkpoint``.
    """
    stream = feed if feed is not None else read_stream(spark, source, PROFILE_FEED_SCHEMA, fmt=fmt)
    flagged = with_cold_drinks_promo(stream.select(*FEED_COLUMNS))
    return start_append(
        flagged,
        target,
        checkpoint or f"{target.rstrip('/')}/checkpoint",
        fmt="csv",
        options={"header": "false", **CSV_VERBATIM},
        available_now=available_now,
    )


def read_promo_output(spark: SparkSession, target: str) -> DataFrame:
    """The promotion stream's output folder as a batch DataFrame with its 23 columns."""
    return spark.read.schema(PROMO_OUTPUT_SCHEMA).option("header", False).options(**CSV_READ_EXACT, lineSep="\n").csv(target)


# Order profile kept current from the receipt stream.


def order_size_updates(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Live counts of each order size per restaurant and day; coordinates are those of the weather cell."""
    r = prepare_receipts(receipts.select(*RESTAURANT_COLUMNS, "total_cost", "date_time"), year)
    r = drop_missing_coordinates(r).withColumn("order_size", order_size(items_count("total_cost")))
    counts = [F.count_if(F.col("order_size") == F.lit(label)).alias(name) for label, name in SIZE_COUNT_COLUMNS.items()]
    return r.groupBy(*RESTAURANT_COLUMNS, F.col("restaurant_date").alias("date")).agg(*counts)


def start_order_profile_stream(
    receipts: DataFrame, weather: DataFrame, table: str, checkpoint: str, year: int = DEFAULT_YEAR, available_now: bool = False
) -> StreamingQuery:
    """Keep the order profile of ``year`` current in a table keyed by restaurant, day and temperature.

    The stream only counts receipts.  Each batch joins the restaurant-days it
    changed with the readings of their cell, reduced to one row per temperature
    with its multiplicity; a restaurant-day's counts are multiplied by that.
    """
    w = prepare_weather(weather.select("lat", "lng", "avg_tmpr_c", "wthr_date"), year)
    readings = _materialized(
        filter_warmer_than(drop_missing_coordinates(w))
        .groupBy(F.col("weather_date").alias("date"), "lat", "lng", "avg_tmpr_c")
        .agg(F.count(F.lit(1)).alias("readings"))
    )

    def profile(changed: DataFrame) -> DataFrame:
        pairs = changed.join(readings, ["date", "lat", "lng"])
        counted = pairs.withColumns({name: F.col(name) * F.col("readings") for name in SIZE_COUNT_COLUMNS.values()})
        popular = most_popular("tiny_orders", "small_orders", "medium_orders", "large_orders")
        return counted.withColumn("most_popular_order_type", popular).select(*PROFILE_COLUMNS)

    updates = order_size_updates(receipts, year)
    keys = (*RESTAURANT_COLUMNS, "date", "avg_tmpr_c")
    return start_keyed(updates, table, checkpoint, available_now=available_now, finish=profile, keys=keys)


def read_order_profile(spark: SparkSession, table: str) -> DataFrame:
    """The current order profile from its keyed table."""
    keys = (*RESTAURANT_COLUMNS, "date", "avg_tmpr_c")
    values = (*SIZE_COUNT_COLUMNS.values(), "most_popular_order_type")
    return read_keyed_table(spark, table, keys, values).select(*PROFILE_COLUMNS)


# Copy counting: re-delivered rows collapse to one row with the number of arrivals.


def copies_updates(stream: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Live count of arrivals per distinct row over ``columns`` (nulls equal, text exact)."""
    return stream.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def read_copies(spark: SparkSession, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Distinct rows and their arrival counts from a copy-counting table."""
    return read_keyed_table(spark, table, columns, ("copies",))


# Daily promotion counts per country.


def daily_promo_updates(feed: DataFrame) -> DataFrame:
    """Live rows and promotion rows per country, day and restaurant."""
    flagged = with_cold_drinks_promo(feed.where(F.col("date").isNotNull()))
    return flagged.groupBy("country", "date", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("promo_cold_drinks").alias("promo_rows")
    )


def read_daily_promo_counts(spark: SparkSession, table: str) -> DataFrame:
    """Per country and day: rows, promotion rows, restaurants and restaurants with a promotion row."""
    per_restaurant = read_keyed_table(spark, table, ("country", "date", "id"), ("rows", "promo_rows"))
    return per_restaurant.groupBy("country", "date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("promo_rows").cast("bigint").alias("promo_rows"),
        F.count("id").alias("restaurants"),
        F.count_if(F.col("promo_rows") > 0).alias("promo_restaurants"),
    )


# Sales on days with and without the promotion.

FEED_DAY_KEYS = ("id", "date")
SALE_KEYS = ("id", "date", "receipt_id")


def promo_day_updates(feed: DataFrame) -> DataFrame:
    """Live promotion flag per restaurant and profile day: whether any row of the feed is warm enough."""
    warm = F.coalesce(F.max(F.col("avg_tmpr_c") > PROMO_THRESHOLD_C), F.lit(False))
    return feed.where(F.col("date").isNotNull()).groupBy("id", "date").agg(warm.alias("promo_cold_drinks"))


def sale_updates(arrivals: DataFrame) -> DataFrame:
    """Live current cost per receipt and day: the one delivered last (ties: the larger), null if none has a cost."""
    timed = arrivals.where(F.col("date_time").isNotNull())
    cost = F.when(~F.isnan("total_cost"), F.col("total_cost"))
    version = F.when(cost.isNotNull(), F.struct("received_at", "total_cost"))
    sales = timed.groupBy("id", F.col("date_time").cast("date").alias("date"), "receipt_id").agg(F.max(version).alias("current"))
    return sales.select(*SALE_KEYS, F.col("current.total_cost").alias("total_cost"))


def start_promo_sales_streams(
    feed: DataFrame, arrivals: DataFrame, days: str, sales: str, checkpoint: str, available_now: bool = False
) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep promotion days and current receipt costs in two keyed tables.

    The streams share nothing, so either may run ahead, stop or restart without the other;
    ``read_promo_sales`` brings their current states together.
    """
    return (
        start_keyed(promo_day_updates(feed), days, f"{checkpoint}/days", available_now=available_now, keys=FEED_DAY_KEYS),
        start_keyed(sale_updates(arrivals), sales, f"{checkpoint}/sales", available_now=available_now, keys=SALE_KEYS),
    )


def read_promo_sales(spark: SparkSession, days: str, sales: str) -> DataFrame:
    """Receipts and revenue of every restaurant-day in the feed that has deliveries, with its promotion flag."""
    flags = read_keyed_table(spark, days, FEED_DAY_KEYS, ("promo_cold_drinks",)).withColumnRenamed("id", "feed_id")
    sold = read_keyed_table(spark, sales, SALE_KEYS, ("total_cost",)).groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("revenue")
    )
    joined = sold.withColumn("feed_id", F.col("id").cast("string")).join(flags, ["feed_id", "date"])
    return joined.select("id", "date", "promo_cold_drinks", "receipts", "revenue")


# Validation of the profile feed on arrival.


def feed_arrival_checks() -> list[tuple[Column, str]]:
    """Checks a streamed profile row must pass to enter the main output."""
    expected = most_popular("tiny_orders", "small_orders", "medium_orders", "large_orders")
    return [
        (F.col("id").isNull() | (F.trim(F.col("id")) == F.lit("")), "missing_id"),
        (F.col("date").isNull(), "missing_date"),
        (F.col("avg_tmpr_c").isNull(), "missing_temperature"),
        (~F.coalesce(F.col("most_popular_order_type") == expected, F.lit(False)), "wrong_popular"),
    ]


def start_feed_quarantine_stream(
    feed: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Flag arriving profile rows; append valid rows to one folder and invalid rows, with reasons, to another.

    Each micro-batch is written under ``batch=<id>`` in both folders and a
    replayed batch overwrites its own folders, so no row lands twice.
    """
    checked = with_cold_drinks_promo(feed.select(*FEED_COLUMNS)).withColumn(
        "reasons", reasons(*feed_arrival_checks())
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.size("reasons") == 0).drop("reasons")
            good.write.mode("overwrite").parquet(f"{valid_path.rstrip('/')}/batch={batch_id}")
            bad = batch.where(F.size("reasons") > 0)
            bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = checked.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_feed_quarantine(spark: SparkSession, valid_path: str, quarantine_path: str) -> DataFrame:
    """Every row the quarantine stream judged: ``id``, ``date``, ``receipt_id``, flag, reasons, ``valid``."""
    good = spark.read.parquet(valid_path).select(
        "id", "date", "receipt_id", "promo_cold_drinks", F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid")
    )
    bad = spark.read.parquet(quarantine_path).select(
        "id", "date", "receipt_id", "promo_cold_drinks", "reasons", F.lit(False).alias("valid")
    )
    return good.unionByName(bad)


# Receipt-time windows.


def _dated(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("date_time").isNotNull())


def hourly_updates(receipts: DataFrame) -> DataFrame:
    """Live receipts and gross per restaurant and clock hour of receipt time."""
    g = _dated(receipts).groupBy("id", F.window("date_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross")
    )
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "receipts", "gross")


def sliding_city_updates(receipts: DataFrame, length: str = "60 minutes", slide: str = "15 minutes") -> DataFrame:
    """Live receipts and gross per city in sliding windows of receipt time."""
    g = _dated(receipts).groupBy("country", "city", F.window("date_time", length, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross")
    )
    return g.select(
        "country", "city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "receipts", "gross"
    )


def hot_restaurant_updates(receipts: DataFrame) -> DataFrame:
    """Live receipts per restaurant and clock hour with the smallest city and country seen."""
    g = _dated(receipts).groupBy("id", F.window("date_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("receipts"), F.min("country").alias("country"), F.min("city").alias("city")
    )
    return g.select("id", F.col("w.start").alias("window_start"), "receipts", "country", "city")


def start_hot_restaurant_stream(
    receipts: DataFrame, counts: str, alerts: str, checkpoint: str, threshold: int = 5, available_now: bool = False
) -> StreamingQuery:
    """Append one alert to ``alerts`` when a restaurant's receipts of a clock hour reach ``threshold``.

    The current counts are kept in the keyed table ``counts``.  A restaurant-hour
    that an earlier batch has alerted on is not alerted on again; a batch that is
    repeated after a failure replaces its own alerts.
    """
    record = keyed_table_writer(counts)

    def write(batch: DataFrame, batch_id: int) -> None:
        record(batch, batch_id)
        spark = batch.sparkSession
        hot = spark.read.parquet(f"{counts}/batch={batch_id}").where(F.col("receipts") >= threshold)
        if batch_id > 0:
            past = spark.read.parquet(alerts).where(F.col("batch") < batch_id)
            past = past.select(F.col("id").alias("past_id"), F.col("window_start").alias("past_start"))
            again = F.col("id").eqNullSafe(F.col("past_id")) & (F.col("window_start") == F.col("past_start"))
            hot = hot.join(past, again, "left_anti")
        hot.write.mode("overwrite").parquet(f"{alerts}/batch={batch_id}")

    return start_updates(hot_restaurant_updates(receipts), write, checkpoint, available_now=available_now)


def read_hot_restaurant_alerts(spark: SparkSession, counts: str, alerts: str) -> DataFrame:
    """Every alert with the current receipts, country and city of its restaurant and hour."""
    current = read_keyed_table(spark, counts, ("id", "window_start"), ("receipts", "country", "city"))
    sent = spark.read.parquet(alerts).select(F.col("id").alias("sent_id"), F.col("window_start").alias("sent_start"))
    same = F.col("id").eqNullSafe(F.col("sent_id")) & (F.col("window_start") == F.col("sent_start"))
    return current.join(sent, same).select(*current.columns)


def receipt_time_updates(receipts: DataFrame) -> DataFrame:
    """Live receipts and gross per restaurant and receipt time, the input of service sessions."""
    return _dated(receipts).groupBy("id", "date_time").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross")
    )


# Weather cells merged as readings arrive.


def weather_cell_updates(weather: DataFrame) -> DataFrame:
    """Live per-cell daily statistics; identical readings count once even across batches."""
    w = weather.select(*WEATHER_COLUMNS).where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("wthr_date").isNotNull()
    )
    w = w.dropDuplicates(list(WEATHER_COLUMNS)).withColumns({"lat": snap("lat"), "lng": snap("lng")})
    t = F.when(valid_temperature(), F.col("avg_tmpr_c"))
    return w.groupBy("lat", "lng", "wthr_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(t).alias("avg_tmpr_c"),
        F.min(t).alias("min_tmpr_c"),
        F.max(t).alias("max_tmpr_c"),
        F.max("city").alias("city"),
    )


# Receipts enriched as they arrive.


def enriched_receipt_stream(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each receipt of ``year`` with its cell's deduplicated daily temperature and the promotion flag."""
    r = filter_year(receipts.select("receipt_id", "id", "lat", "lng", "date_time"), "date_time", year)
    r = r.select(
        "receipt_id", "id", F.to_date("date_time").alias("day"), snap("lat").alias("clat"), snap("lng").alias("clng")
    )
    temps = cell_day_temperature(weather, year).select(
        F.col("wthr_date").alias("day"), F.col("lat").alias("clat"), F.col("lng").alias("clng"), "avg_tmpr_c"
    )
    j = r.join(_materialized(temps), ["day", "clat", "clng"], "left")
    return with_cold_drinks_promo(j.select("receipt_id", "id", "day", "avg_tmpr_c"))



def _reference_sql() -> dict[str, str]:
    from thermotill.functions.sqltext import in_year_sql, most_popular_sql, snap_sql

    lat, lng = snap_sql("lat"), snap_sql("lng")
    valid_t = "avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)"
    t = f"CASE WHEN {valid_t} THEN avg_tmpr_c END"
    temps = (
        f"(SELECT wthr_date AS day, {lat} AS clat, {lng} AS clng, avg(avg_tmpr_c) AS avg_tmpr_c "
        f"FROM (SELECT DISTINCT * FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL "
        f"AND {valid_t}) GROUP BY 1, 2, 3)"
    )
    popular = most_popular_sql("tiny_orders", "small_orders", "medium_orders", "large_orders")
    return {
        "promo": "SELECT *, coalesce(avg_tmpr_c > 25E0, false) AS promo_cold_drinks FROM profile_feed",
        "feed_dedup": "SELECT *, count(*) AS copies FROM profile_feed GROUP BY ALL",
        "receipt_dedup": (
            "SELECT id, franchise_id, franchise_name, restaurant_franchise_id, country, city, lat, lng, receipt_id, "
            "total_cost, discount, date_time, count(*) AS copies FROM receipts GROUP BY ALL"
        ),
        "daily_promo_counts": """
SELECT country, date, count(*) AS rows, count(CASE WHEN avg_tmpr_c > 25 THEN 1 END) AS promo_rows,
       count(DISTINCT id) AS restaurants, count(DISTINCT CASE WHEN avg_tmpr_c > 25 THEN id END) AS promo_restaurants
FROM profile_feed WHERE date IS NOT NULL GROUP BY 1, 2""",
        "feed_quarantine": f"""
SELECT id, date, receipt_id, coalesce(avg_tmpr_c > 25E0, false) AS promo_cold_drinks, reasons, len(reasons) = 0 AS valid
FROM (SELECT *, list_filter([
    CASE WHEN id IS NULL OR trim(id) = '' THEN 'missing_id' END,
    CASE WHEN date IS NULL THEN 'missing_date' END,
    CASE WHEN avg_tmpr_c IS NULL THEN 'missing_temperature' END,
    CASE WHEN coalesce(most_popular_order_type = {popular}, false) THEN NULL ELSE 'wrong_popular' END],
    lambda x: x IS NOT NULL) AS reasons FROM profile_feed)""",
        "hourly": """
SELECT id, time_bucket(INTERVAL 1 HOUR, date_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, date_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS receipts, sum(total_cost) AS gross
FROM receipts WHERE date_time IS NOT NULL GROUP BY 1, 2, 3""",
        "sliding": """
SELECT country, city, ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, count(*) AS receipts,
       sum(total_cost) AS gross
FROM (SELECT country, city, total_cost,
             time_bucket(INTERVAL 15 MINUTE, date_time) - k * INTERVAL 15 MINUTE AS ws
      FROM receipts, (SELECT unnest([0, 1, 2, 3]) AS k) ks WHERE date_time IS NOT NULL)
GROUP BY 1, 2, 3, 4""",
        "hot": """
SELECT id, time_bucket(INTERVAL 1 HOUR, date_time) AS window_start, count(*) AS receipts,
       min(country) AS country, min(city) AS city
FROM receipts WHERE date_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 5""",
        "weather_upsert": f"""
SELECT {lat} AS lat, {lng} AS lng, wthr_date, count(*) AS n_readings, avg({t}) AS avg_tmpr_c,
       min({t}) AS min_tmpr_c, max({t}) AS max_tmpr_c, max(city) AS city
FROM (SELECT DISTINCT * FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL)
GROUP BY 1, 2, 3""",
        "enriched": f"""
SELECT r.receipt_id, r.id, r.day, t.avg_tmpr_c, coalesce(t.avg_tmpr_c > 25E0, false) AS promo_cold_drinks
FROM (SELECT receipt_id, id, CAST(date_time AS DATE) AS day, {lat} AS clat, {lng} AS clng FROM receipts
      WHERE {in_year_sql('date_time', DEFAULT_YEAR)}) r
LEFT JOIN {temps} t ON t.day = r.day AND t.clat = r.clat AND t.clng = r.clng""",
    }


_SQL = _reference_sql()

# Reference SQL (DuckDB) for each stream's final result, over views of its input tables.
PROMO_FLAG_SQL = _SQL["promo"]
FEED_DEDUP_SQL = _SQL["feed_dedup"]
RECEIPT_DEDUP_SQL = _SQL["receipt_dedup"]
DAILY_PROMO_COUNTS_SQL = _SQL["daily_promo_counts"]
FEED_QUARANTINE_SQL = _SQL["feed_quarantine"]
HOURLY_COUNTS_SQL = _SQL["hourly"]
CITY_SLIDING_REVENUE_SQL = _SQL["sliding"]
HOT_RESTAURANT_ALERTS_SQL = _SQL["hot"]
WEATHER_CELL_UPSERT_SQL = _SQL["weather_upsert"]
ENRICHED_RECEIPT_STREAM_SQL = _SQL["enriched"]

# Reference SQL (DuckDB) for the promotion sales streams.
PROMO_SALES_SQL = """
WITH f AS (SELECT id, date, coalesce(bool_or(avg_tmpr_c > 25), false) AS promo FROM profile_feed WHERE date IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT id, CAST(date_time AS DATE) AS date, receipt_id, received_at,
                  CASE WHEN NOT isnan(total_cost) THEN total_cost END AS cost FROM receipt_arrivals WHERE date_time IS NOT NULL),
     c AS (SELECT id, date, receipt_id, cost FROM a
           QUALIFY row_number() OVER (PARTITION BY id, date, receipt_id
                                      ORDER BY cost IS NULL, received_at DESC NULLS LAST, cost DESC) = 1)
SELECT c.id, c.date, f.promo AS promo_cold_drinks, count(*) AS receipts, sum(c.cost) AS revenue
FROM c JOIN f ON f.id = CAST(c.id AS VARCHAR) AND f.date = c.date GROUP BY ALL
"""

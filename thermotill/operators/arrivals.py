"""Jobs over the tills' delivery log: late and corrected receipts, and what they change.

A receipt may arrive days after it was issued, and again with another amount.  The
log keeps every delivered line with its arrival time ``received_at``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.operators.enrich import DEFAULT_YEAR, as_date
from thermotill.operators.profile import ORDER_PROFILE_SQL, PROFILE_COLUMNS, order_profile
from thermotill.sources.scratch import scratch_dir

DEFAULT_SINCE = datetime(2022, 12, 1)


def touched_days(arrivals: DataFrame, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """The restaurant-days (``id``, ``date``) of all lines that arrived at ``since`` or later."""
    recent = arrivals.where(F.col("received_at") >= F.lit(since).cast(arrivals.schema["received_at"].dataType))
    days = recent.select("id", as_date(recent, "date_time").alias("date"))
    return days.where("id is not null and date is not null").distinct()


def changed_order_profile(
    receipts: DataFrame, weather: DataFrame, touched: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The order profile of the ``touched`` restaurant-days, counted over all their receipts, old and new."""
    day = as_date(receipts, "date_time")
    keys = touched.select(F.col("id").alias("touched_id"), F.col("date").alias("touched_date"))
    own = receipts.join(keys, (F.col("id") == F.col("touched_id")) & (day == F.col("touched_date")), "left_semi")
    return order_profile(own, weather, year)


def refresh_order_profile(
    table: str,
    receipts: DataFrame,
    weather: DataFrame,
    arrivals: DataFrame,
    since: datetime = DEFAULT_SINCE,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Replace the restaurant-days that changed since the last run in the profile stored at ``table``.

    The table is Parquet partitioned by ``month``; only months with changed days
    are written, each as a whole, and their other rows are carried over.  (Receipts and
    readings are only ever added, so a month never loses all of its rows.)  A missing
    table is created.  A second run with the same input leaves the same rows, so
    a run that was broken off can simply be repeated.  Returns the new rows of the changed days.
    """
    spark = receipts.sparkSession
    work = scratch_dir(spark, "refresh")
    touched_days(arrivals, since).write.parquet(f"{work}/touched")
    touched = spark.read.parquet(f"{work}/touched")
    changed_order_profile(receipts, weather, touched, year).write.parquet(f"{work}/changed")
    changed = spark.read.parquet(f"{work}/changed")

    month = F.date_format("date", "yyyy-MM").alias("month")
    fresh = changed.select(*PROFILE_COLUMNS, month)
    try:
        stored = spark.read.schema(fresh.schema).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        months = touched.select(month).distinct()
        kept = stored.join(F.broadcast(months), "month", "left_semi").join(touched, ["id", "date"], "left_anti")
        fresh = kept.select(*PROFILE_COLUMNS, "month").unionByName(fresh)
    # The new months are complete before any stored one is replaced.
    fresh.write.parquet(f"{work}/months")
    (
        spark.read.parquet(f"{work}/months")
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(table)
    )
    return changed


def arrival_minutes(arrivals: DataFrame) -> DataFrame:
    """Lines per arrival time and receipt day, with their earliest and latest ``date_time``; works on streams too."""
    timed = arrivals.where("date_time is not null and received_at is not null")
    return timed.groupBy("received_at", as_date(timed, "date_time").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"), F.min("date_time").alias("earliest"), F.max("date_time").alias("latest")
    )


def late_receipts(minutes: DataFrame) -> DataFrame:
    """Per day, how many receipts arrived after receipts of later days, and how late (from ``arrival_minutes``).

    What had arrived before a line depends on arrival times alone.  The latest receipt
    seen so far is a running maximum within each day of arrival, on top of the
    maximum of the days before, so no window holds more than a day's arrival times.
    """
    arrived = minutes.groupBy("received_at").agg(F.max("latest").alias("latest"))
    arrived = arrived.withColumn("arrival_day", F.col("received_at").cast("date"))
    before = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    days = arrived.groupBy("arrival_day").agg(F.max("latest").alias("latest"))
    days = days.select("arrival_day", F.max("latest").over(before).alias("days_before"))  # one row per calendar day
    earlier = Window.partitionBy("arrival_day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    seen = arrived.join(days, "arrival_day").select(
        "received_at", F.greatest("days_before", F.max("latest").over(earlier)).alias("seen")
    )
    late = F.col("seen").cast("date") > F.col("day")
    delay = (F.col("seen") - F.col("earliest")).cast("interval second").cast("decimal(18, 6)").cast("double")
    return minutes.join(seen, "received_at").groupBy("day").agg(
        F.sum("receipts").alias("receipts"),
        F.coalesce(F.sum(F.when(late, F.col("receipts"))), F.lit(0)).cast("long").alias("late_receipts"),
        F.max(F.when(late, F.datediff(F.col("seen").cast("date"), "day"))).alias("max_days_late"),
        F.max(F.when(late, delay)).alias("max_delay_s"),
    )


def revenue_restatement(arrivals: DataFrame) -> DataFrame:
    """Revenue per restaurant and day as first reported and after corrections.

    A receipt's first cost is that of its earliest delivery (ties: the smaller), its current
    cost that of its latest (ties: the larger).  Lines without time or cost don't count.
    """
    usable = arrivals.where("date_time is not null and received_at is not null and total_cost is not null")
    usable = usable.where(~F.isnan("total_cost")).withColumn("day", as_date(arrivals, "date_time"))
    version = F.struct("received_at", "total_cost")
    receipts = usable.groupBy("id", "day", "receipt_id").agg(F.min(version).alias("first"), F.max(version).alias("current"))
    first, current = F.col("first.total_cost"), F.col("current.total_cost")
    return receipts.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(first != current).alias("restated"),
        F.sum(first).alias("first_revenue"),
        F.sum(current).alias("current_revenue"),
    )


# Reference SQL (DuckDB) for the changed rows of the order profile.
CHANGED_ORDER_PROFILE_SQL = f"""
SELECT p.* FROM ({ORDER_PROFILE_SQL}) p
WHERE EXISTS (SELECT 1 FROM receipt_arrivals a
              WHERE a.id = p.id AND CAST(a.date_time AS DATE) = p.date AND a.received_at >= TIMESTAMP '{DEFAULT_SINCE}')
"""

# Reference SQL (DuckDB) for late_receipts.
LATE_RECEIPTS_SQL = """
WITH a AS (SELECT date_time, received_at, CAST(date_time AS DATE) AS day FROM receipt_arrivals
           WHERE date_time IS NOT NULL AND received_at IS NOT NULL),
     m AS (SELECT received_at, max(max(date_time)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS seen FROM a GROUP BY received_at),
     l AS (SELECT a.*, m.seen, coalesce(CAST(m.seen AS DATE) > a.day, false) AS late FROM a JOIN m USING (received_at))
SELECT day, count(*) AS receipts, count(*) FILTER (late) AS late_receipts,
       CAST(max(date_diff('day', day, CAST(seen AS DATE))) FILTER (late) AS INT) AS max_days_late,
       max(date_diff('microsecond', date_time, seen) / 1e6) FILTER (late) AS max_delay_s
FROM l GROUP BY day
"""

# Reference SQL (DuckDB) for revenue_restatement.
REVENUE_RESTATEMENT_SQL = """
WITH a AS (SELECT *, CAST(date_time AS DATE) AS day,
                  row_number() OVER (PARTITION BY receipt_id, id, date_time::DATE ORDER BY received_at, total_cost) AS up,
                  row_number() OVER (PARTITION BY receipt_id, id, date_time::DATE ORDER BY received_at DESC, total_cost DESC) AS down
           FROM receipt_arrivals
           WHERE date_time IS NOT NULL AND received_at IS NOT NULL AND total_cost IS NOT NULL AND NOT isnan(total_cost)),
     r AS (SELECT id, day, receipt_id, max(total_cost) FILTER (up = 1) AS first, max(total_cost) FILTER (down = 1) AS last
           FROM a GROUP BY ALL)
SELECT id, day, count(*) AS receipts, count(*) FILTER (first <> last) AS restated,
       sum(first) AS first_revenue, sum(last) AS current_revenue
FROM r GROUP BY id, day
"""

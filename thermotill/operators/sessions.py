"""Service sessions: a restaurant's receipts split at quiet spells.

A new session starts at a receipt at least ``gap`` after the previous receipt
of the same restaurant.  Sessions are found per restaurant-day, and only the
day boundaries are stitched per restaurant over its (few) active days, so no
window ever holds all receipts of the busiest restaurant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def service_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from ``events`` (``id``, ``date_time``, ``receipts``, ``gross``; one row per id and time).

    Returns ``id``, ``session_start``, ``session_end``, ``receipts`` and ``gross``.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    e = events.withColumn("day", F.to_date("date_time"))
    in_day = Window.partitionBy("id", "day").orderBy("date_time")
    e = e.withColumn("prev", F.lag("date_time").over(in_day))

    days = e.groupBy("id", "day").agg(F.min("date_time").alias("first_ts"), F.max("date_time").alias("last_ts"))
    over_days = Window.partitionBy("id").orderBy("day")
    days = days.withColumn("prev_last", F.lag("last_ts").over(over_days)).withColumn(
        "opens", F.col("prev_last").isNull() | (F.col("first_ts") >= F.col("prev_last") + gap)
    )

    e = e.join(days.select("id", "day", "opens"), ["id", "day"], "inner")
    starts = F.when(F.col("prev").isNull(), F.col("opens")).otherwise(F.col("date_time") >= F.col("prev") + gap)
    e = e.withColumn("is_start", starts).withColumn(
        "start_in_day",
        F.max(F.when(F.col("is_start"), F.col("date_time"))).over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    )

    last_start = e.groupBy("id", "day").agg(F.max(F.when(F.col("is_start"), F.col("date_time"))).alias("last_start"))
    carry = last_start.withColumn(
        "carry", F.last("last_start", ignorenulls=True).over(over_days.rowsBetween(Window.unboundedPreceding, -1))
    ).select("id", "day", "carry")

    e = e.join(carry, ["id", "day"], "inner").withColumn("session_start", F.coalesce("start_in_day", "carry"))
    return e.groupBy("id", "session_start").agg(
        F.max("date_time").alias("session_end"),
        F.sum("receipts").cast("bigint").alias("receipts"),
        F.sum("gross").alias("gross"),
    )


# Reference SQL (DuckDB) for service sessions over view ``receipts`` (one ordered pass per restaurant).
# Equal times of one restaurant are merged first so that ties cannot be ordered two ways.
SERVICE_SESSIONS_SQL = """
WITH r AS (SELECT id, date_time, count(*) AS n, sum(total_cost) AS gross FROM receipts
           WHERE date_time IS NOT NULL GROUP BY id, date_time),
     s AS (SELECT *, lag(date_time) OVER (PARTITION BY id ORDER BY date_time) AS prev FROM r),
     f AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_time >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                     OVER (PARTITION BY id ORDER BY date_time ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT id, min(date_time) AS session_start, max(date_time) AS session_end, CAST(sum(n) AS BIGINT) AS receipts,
       sum(gross) AS gross
FROM f GROUP BY id, k
"""

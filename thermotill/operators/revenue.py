"""Sales reports over receipts: revenue, activity, size mixes and rankings.

Every receipts row counts, repeats and corrections included, unless a report
says otherwise.  ``net`` is the discounted cost ``total_cost - total_cost *
discount``; sums skip nulls and are null when nothing remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.orders import items_count, most_popular, order_size, real_total_cost
from thermotill.functions.sqltext import cost_size_sql, in_year_sql, most_popular_sql
from thermotill.operators.enrich import DEFAULT_YEAR, filter_year

SIZE_LABELS = ("Tiny", "Small", "Medium", "Large")


def _day() -> Column:
    return F.to_date("date_time")


def _month() -> Column:
    return F.trunc(F.to_date("date_time"), "month")


def _dated(receipts: DataFrame) -> DataFrame:
    return receipts.where(F.col("date_time").isNotNull())


def _size() -> Column:
    return order_size(items_count("total_cost"))


def _net() -> Column:
    return real_total_cost("total_cost", "discount")


def _size_counts(prefix: str = "", labels=SIZE_LABELS) -> list[Column]:
    return [F.count_if(F.col("order_size") == F.lit(s)).alias(prefix + s.lower()) for s in labels]


def daily_restaurant_revenue(receipts: DataFrame) -> DataFrame:
    """Per restaurant and day, over the whole history: receipts, gross and net revenue."""
    return (
        _dated(receipts)
        .groupBy("id", _day().alias("day"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross"), F.sum(_net()).alias("net"))
    )


def franchise_monthly_revenue(receipts: DataFrame) -> DataFrame:
    """Per franchise and month: receipts, active restaurants, gross, net and average ticket."""
    return (
        _dated(receipts)
        .groupBy("franchise_id", _month().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("id").alias("restaurants"),
            F.sum("total_cost").alias("gross"),
            F.sum(_net()).alias("net"),
            F.try_divide(F.sum("total_cost"), F.count("total_cost")).alias("avg_ticket"),
        )
    )


def franchise_geo_rollup(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Receipts and revenue of ``year`` by franchise, country and city with subtotals and a grand total.

    ``level`` is the number of grouped columns (3 down to 0), which tells a
    subtotal apart from a real null value.
    """
    # A rollup copies its input once per level, so receipts are first reduced to one row per restaurant and city.
    r = filter_year(receipts, "date_time", year).groupBy("franchise_id", "country", "city", "id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross"), F.sum(_net()).alias("net")
    )
    rolled = r.rollup("franchise_id", "country", "city").agg(
        F.sum("receipts").alias("receipts"),
        F.count_distinct("id").alias("restaurants"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    ).cast("int")
    return rolled.select("franchise_id", "country", "city", level.alias("level"), "receipts", "restaurants", "gross", "net")


def top_restaurants_per_city(receipts: DataFrame, k: int = 10, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ``k`` restaurants with the highest net revenue of ``year`` in each city, ties to smaller id."""
    per_restaurant = (
        filter_year(receipts, "date_time", year)
        .groupBy("country", "city", "id")
        .agg(F.sum(_net()).alias("net"), F.count(F.lit(1)).alias("receipts"))
        .where(F.col("net").isNotNull())
    )
    order = Window.partitionBy("country", "city").orderBy(F.col("net").desc(), F.col("id").asc())
    ranked = per_restaurant.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("country", "city", F.col("rank").cast("int").alias("rank"), "id", "net", "receipts")


def restaurant_rolling_revenue(receipts: DataFrame, days: int = 7, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per restaurant and day of ``year``: receipts, gross and the trailing ``days``-day gross.

    Every calendar day between a restaurant's first and last receipt day gets
    a row.  Each day with receipts adds the idle days up to the next one, so
    the calendar grows where the daily totals lie and not in a few tasks.
    """
    r = filter_year(receipts, "date_time", year)
    daily = r.groupBy("id", _day().alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross")
    )
    before_next = F.date_sub(F.lead("day").over(Window.partitionBy("id").orderBy("day")), 1)
    spans = daily.withColumn("last", F.coalesce(before_next, "day"))
    open_day = F.col("date") == F.col("day")
    full = spans.withColumn("date", F.explode(F.sequence("day", "last"))).select(
        "id",
        F.col("date").alias("day"),
        F.when(open_day, F.col("receipts")).otherwise(0).cast("bigint").alias("receipts"),
        F.when(open_day & F.col("gross").isNotNull(), F.col("gross")).otherwise(0.0).alias("gross"),
    )
    w = Window.partitionBy("id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return full.withColumn("rolling_7d", F.sum("gross").over(w))


def restaurant_monthly_pivot(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per restaurant with its receipts of ``year`` per month as ``m01``..``m12`` and ``total``."""
    r = filter_year(receipts, "date_time", year).withColumn("m", F.month("date_time"))
    months = [F.count_if(F.col("m") == m).alias(f"m{m:02d}") for m in range(1, 13)]
    return r.groupBy("id").agg(*months, F.count(F.lit(1)).alias("total"))


def hourly_order_size_mix(receipts: DataFrame) -> DataFrame:
    """Receipts per hour of day and order size, with each size's share of the hour."""
    counts = (
        _dated(receipts)
        .groupBy(F.hour("date_time").cast("int").alias("hour"), _size().alias("order_size"))
        .agg(F.count(F.lit(1)).alias("receipts"))
    )
    return counts.withColumn("share", F.col("receipts") / F.sum("receipts").over(Window.partitionBy("hour")))


def weekday_order_profile(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per franchise and weekday (1 = Monday): receipts per active restaurant-day and the most common size."""
    r = filter_year(receipts, "date_time", year).withColumns(
        {"day": _day(), "weekday": (F.weekday("date_time") + 1).cast("int"), "order_size": _size()}
    )
    g = r.groupBy("franchise_id", "weekday").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("id", "day").alias("restaurant_days"),
        *_size_counts(),
    )
    return g.withColumn("per_restaurant_day", F.col("receipts") / F.col("restaurant_days")).withColumn(
        "most_popular", most_popular("tiny", "small", "medium", "large")
    ).select(
        "franchise_id", "weekday", "receipts", "restaurant_days", "per_restaurant_day",
        "tiny", "small", "medium", "large", "most_popular",
    )


def discount_usage_by_franchise(receipts: DataFrame) -> DataFrame:
    """Per franchise: how often it discounts, the mean discount, out-of-range discounts and revenue given away."""
    d = F.col("discount")
    return receipts.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(d.isNotNull() & (d != 0)).alias("with_discount"),
        F.avg(d).alias("mean_discount"),
        F.count_if((d < 0) | (d > 1)).alias("out_of_range"),
        F.sum(F.col("total_cost") * d).alias("given_away"),
    )


def city_month_popular_size(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per city and month of ``year``: receipts per size class and the most common valid class."""
    r = filter_year(receipts, "date_time", year).withColumn("order_size", _size())
    g = r.groupBy("country", "city", _month().alias("month")).agg(
        *_size_counts(labels=("Erroneous",) + SIZE_LABELS)
    )
    return g.withColumn("most_popular", most_popular("tiny", "small", "medium", "large"))


def large_order_share_trend(receipts: DataFrame) -> DataFrame:
    """Monthly share of Large orders per country and its change from the previous calendar month."""
    g = (
        _dated(receipts)
        .withColumn("order_size", _size())
        .groupBy("country", _month().alias("month"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.count_if(F.col("order_size") == "Large").alias("large"))
        .withColumn("share", F.col("large") / F.col("receipts"))
    )
    w = Window.partitionBy("country").orderBy("month")
    prev_month, prev_share = F.lag("month").over(w), F.lag("share").over(w)
    return g.withColumn(
        "change", F.when(F.add_months(prev_month, 1) == F.col("month"), F.col("share") - prev_share)
    )


def restaurant_activity_span(receipts: DataFrame) -> DataFrame:
    """Per restaurant: first and last receipt time, active days, receipts, span in days and activity ratio."""
    g = _dated(receipts).groupBy("id").agg(
        F.min("date_time").alias("first_seen"),
        F.max("date_time").alias("last_seen"),
        F.count_distinct(_day()).alias("active_days"),
        F.count(F.lit(1)).alias("receipts"),
    )
    span = (F.datediff(F.to_date("last_seen"), F.to_date("first_seen")) + 1).cast("int")
    return g.withColumn("span_days", span).withColumn("activity_ratio", F.col("active_days") / F.col("span_days"))


def restaurant_idle_gaps(receipts: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` days without receipts between two active days of a restaurant."""
    days = _dated(receipts).select("id", _day().alias("day")).distinct()
    w = Window.partitionBy("id").orderBy("day")
    stepped = days.withColumn("prev", F.lag("day").over(w))
    length = F.datediff("day", "prev") - 1
    return stepped.where(length >= min_days).select(
        "id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        length.cast("int").alias("days"),
    )


def daily_revenue_anomalies(
    receipts: DataFrame, threshold: float = 3.0, min_days: int = 7, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Restaurant-days of ``year`` whose gross lies ``threshold`` or more sample deviations from the mean day."""
    daily = (
        filter_year(receipts, "date_time", year)
        .groupBy("id", _day().alias("day"))
        .agg(F.sum("total_cost").alias("gross"))
        .where(F.col("gross").isNotNull())
    )
    w = Window.partitionBy("id")
    stats = daily.withColumns(
        {"mean": F.avg("gross").over(w), "deviation": F.stddev_samp("gross").over(w), "n": F.count(F.lit(1)).over(w)}
    )
    scored = stats.where((F.col("n") >= min_days) & (F.col("deviation") > 0)).withColumn(
        "z", F.try_divide(F.col("gross") - F.col("mean"), F.col("deviation"))
    )
    return scored.where(F.abs("z") >= threshold).select("id", "day", "gross", "mean", "deviation", "z")


_Y = in_year_sql("date_time", DEFAULT_YEAR)
_NET = "total_cost - total_cost * discount"
_SIZE = cost_size_sql("total_cost")

# Reference SQL (DuckDB) for daily_restaurant_revenue over view ``receipts``.
DAILY_RESTAURANT_REVENUE_SQL = f"""
SELECT id, CAST(date_time AS DATE) AS day, count(*) AS receipts, sum(total_cost) AS gross, sum({_NET}) AS net
FROM receipts WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for franchise_monthly_revenue.
FRANCHISE_MONTHLY_REVENUE_SQL = f"""
SELECT franchise_id, CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS receipts,
       count(DISTINCT id) AS restaurants, sum(total_cost) AS gross, sum({_NET}) AS net,
       sum(total_cost) / count(total_cost) AS avg_ticket
FROM receipts WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for franchise_geo_rollup.
FRANCHISE_GEO_ROLLUP_SQL = f"""
SELECT franchise_id, country, city,
       CAST(3 - (grouping(franchise_id) + grouping(country) + grouping(city)) AS INT) AS level,
       count(*) AS receipts, count(DISTINCT id) AS restaurants, sum(total_cost) AS gross, sum({_NET}) AS net
FROM receipts WHERE {_Y} GROUP BY ROLLUP (franchise_id, country, city)
"""

# Reference SQL (DuckDB) for top_restaurants_per_city.
TOP_RESTAURANTS_PER_CITY_SQL = f"""
WITH g AS (SELECT country, city, id, sum({_NET}) AS net, count(*) AS receipts FROM receipts WHERE {_Y}
           GROUP BY 1, 2, 3 HAVING sum({_NET}) IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY net DESC, id) AS rank FROM g)
SELECT country, city, CAST(rank AS INT) AS rank, id, net, receipts FROM r WHERE rank <= 10
"""

# Reference SQL (DuckDB) for restaurant_rolling_revenue.
RESTAURANT_ROLLING_REVENUE_SQL = f"""
WITH d AS (SELECT id, CAST(date_time AS DATE) AS day, count(*) AS receipts, sum(total_cost) AS gross
           FROM receipts WHERE {_Y} GROUP BY 1, 2),
     span AS (SELECT id, min(day) AS a, max(day) AS b FROM d GROUP BY id),
     cal AS (SELECT id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
     full_days AS (SELECT cal.id, cal.day, coalesce(d.receipts, 0) AS receipts, coalesce(d.gross, 0E0) AS gross
                   FROM cal LEFT JOIN d ON cal.id = d.id AND cal.day = d.day)
SELECT id, day, receipts, gross,
       sum(gross) OVER (PARTITION BY id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS rolling_7d
FROM full_days
"""

# Reference SQL (DuckDB) for restaurant_monthly_pivot.
RESTAURANT_MONTHLY_PIVOT_SQL = (
    "SELECT id, "
    + ", ".join(f"count(CASE WHEN month(date_time) = {m} THEN 1 END) AS m{m:02d}" for m in range(1, 13))
    + f", count(*) AS total FROM receipts WHERE {_Y} GROUP BY id"
)

# Reference SQL (DuckDB) for hourly_order_size_mix.
HOURLY_ORDER_SIZE_MIX_SQL = f"""
WITH g AS (SELECT CAST(hour(date_time) AS INT) AS hour, {_SIZE} AS order_size, count(*) AS receipts
           FROM receipts WHERE date_time IS NOT NULL GROUP BY 1, 2)
SELECT *, receipts / sum(receipts) OVER (PARTITION BY hour) AS share FROM g
"""

# Reference SQL (DuckDB) for weekday_order_profile.
WEEKDAY_ORDER_PROFILE_SQL = f"""
WITH r AS (SELECT franchise_id, id, CAST(date_time AS DATE) AS day, CAST(isodow(date_time) AS INT) AS weekday,
                  {_SIZE} AS s FROM receipts WHERE {_Y}),
     g AS (SELECT franchise_id, weekday, count(*) AS receipts, count(DISTINCT (id, day)) AS restaurant_days,
                  count(CASE WHEN s = 'Tiny' THEN 1 END) AS tiny, count(CASE WHEN s = 'Small' THEN 1 END) AS small,
                  count(CASE WHEN s = 'Medium' THEN 1 END) AS medium, count(CASE WHEN s = 'Large' THEN 1 END) AS large
           FROM r GROUP BY 1, 2)
SELECT franchise_id, weekday, receipts, restaurant_days, receipts / restaurant_days AS per_restaurant_day,
       tiny, small, medium, large, {most_popular_sql('tiny', 'small', 'medium', 'large')} AS most_popular
FROM g
"""

# Reference SQL (DuckDB) for discount_usage_by_franchise.
DISCOUNT_USAGE_BY_FRANCHISE_SQL = """
SELECT franchise_id, count(*) AS receipts,
       count(CASE WHEN discount IS NOT NULL AND discount <> 0 THEN 1 END) AS with_discount,
       avg(discount) AS mean_discount, count(CASE WHEN discount < 0 OR discount > 1 THEN 1 END) AS out_of_range,
       sum(total_cost * discount) AS given_away
FROM receipts GROUP BY franchise_id
"""

# Reference SQL (DuckDB) for city_month_popular_size.
CITY_MONTH_POPULAR_SIZE_SQL = f"""
WITH g AS (SELECT country, city, CAST(date_trunc('month', date_time) AS DATE) AS month,
                  count(CASE WHEN {_SIZE} = 'Erroneous' THEN 1 END) AS erroneous,
                  count(CASE WHEN {_SIZE} = 'Tiny' THEN 1 END) AS tiny,
                  count(CASE WHEN {_SIZE} = 'Small' THEN 1 END) AS small,
                  count(CASE WHEN {_SIZE} = 'Medium' THEN 1 END) AS medium,
                  count(CASE WHEN {_SIZE} = 'Large' THEN 1 END) AS large
           FROM receipts WHERE {_Y} GROUP BY 1, 2, 3)
SELECT *, {most_popular_sql('tiny', 'small', 'medium', 'large')} AS most_popular FROM g
"""

# Reference SQL (DuckDB) for large_order_share_trend.
LARGE_ORDER_SHARE_TREND_SQL = f"""
WITH g AS (SELECT country, CAST(date_trunc('month', date_time) AS DATE) AS month, count(*) AS receipts,
                  count(CASE WHEN {_SIZE} = 'Large' THEN 1 END) AS large
           FROM receipts WHERE date_time IS NOT NULL GROUP BY 1, 2)
SELECT g.*, g.large / g.receipts AS share, g.large / g.receipts - p.large / p.receipts AS change
FROM g LEFT JOIN g p ON p.country IS NOT DISTINCT FROM g.country AND p.month = g.month - INTERVAL 1 MONTH
"""

# Reference SQL (DuckDB) for restaurant_activity_span.
RESTAURANT_ACTIVITY_SPAN_SQL = """
SELECT id, min(date_time) AS first_seen, max(date_time) AS last_seen,
       count(DISTINCT CAST(date_time AS DATE)) AS active_days, count(*) AS receipts,
       CAST(CAST(max(date_time) AS DATE) - CAST(min(date_time) AS DATE) + 1 AS INT) AS span_days,
       count(DISTINCT CAST(date_time AS DATE)) / (CAST(max(date_time) AS DATE) - CAST(min(date_time) AS DATE) + 1) AS activity_ratio
FROM receipts WHERE date_time IS NOT NULL GROUP BY id
"""

# Reference SQL (DuckDB) for restaurant_idle_gaps.
RESTAURANT_IDLE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT id, CAST(date_time AS DATE) AS day FROM receipts WHERE date_time IS NOT NULL),
     s AS (SELECT id, day, lag(day) OVER (PARTITION BY id ORDER BY day) AS prev FROM d)
SELECT id, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end, CAST(day - prev - 1 AS INT) AS days
FROM s WHERE day - prev - 1 >= 3
"""

# Reference SQL (DuckDB) for daily_revenue_anomalies.
DAILY_REVENUE_ANOMALIES_SQL = f"""
WITH d AS (SELECT id, CAST(date_time AS DATE) AS day, sum(total_cost) AS gross FROM receipts WHERE {_Y}
           GROUP BY 1, 2 HAVING sum(total_cost) IS NOT NULL),
     s AS (SELECT *, avg(gross) OVER (PARTITION BY id) AS mean, stddev_samp(gross) OVER (PARTITION BY id) AS deviation,
                  count(*) OVER (PARTITION BY id) AS n FROM d)
SELECT id, day, gross, mean, deviation, (gross - mean) / deviation AS z
FROM s WHERE n >= 7 AND deviation > 0 AND abs((gross - mean) / deviation) >= 3
"""

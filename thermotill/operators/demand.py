"""Demand against temperature: receipts joined to the temperature of their cell and day.

A receipt's temperature is the mean of the usable readings (identical rows
once, no null or NaN temperature) of its 0.01-degree cell on its day, or null.
Reports first count receipts per group, day and cell, so the join meets one row
per cell-day however many receipts a busy restaurant has; the per-cell-day
temperature table has one row per key and never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.geo import snap
from thermotill.functions.orders import items_count, most_popular, order_size, real_total_cost
from thermotill.functions.sqltext import cost_size_sql, in_year_sql, most_popular_sql, snap_sql
from thermotill.operators.enrich import DEFAULT_YEAR, as_date, filter_year
from thermotill.operators.profile import SIZE_COUNT_COLUMNS
from thermotill.operators.weather import WARM_C, cell_day_temperature
from thermotill.sources.scratch import scratch_dir

CELL_DAY = ("day", "clat", "clng")


def _receipt_cells(receipts: DataFrame, year: int | None) -> DataFrame:
    r = receipts if year is None else filter_year(receipts, "date_time", year)
    return r.withColumns({"day": F.to_date("date_time"), "clat": snap("lat"), "clng": snap("lng")})


def _temperatures(weather: DataFrame, year: int | None) -> DataFrame:
    return cell_day_temperature(weather, year).select(
        F.col("wthr_date").alias("day"), F.col("lat").alias("clat"), F.col("lng").alias("clng"), F.col("avg_tmpr_c").alias("t")
    )


def _with_temperature(grouped: DataFrame, weather: DataFrame, year: int | None, how: str = "left") -> DataFrame:
    return grouped.join(_temperatures(weather, year), list(CELL_DAY), how)


def _sum_where(cond: Column, value: Column) -> Column:
    return F.sum(F.when(cond, value))


def city_daily_sales_weather(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per city and day of ``year``: receipts, gross, net and the mean temperature the receipts saw."""
    r = _receipt_cells(receipts, year)
    g = r.groupBy("country", "city", *CELL_DAY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("gross"), F.sum(real_total_cost("total_cost", "discount")).alias("net")
    )
    j = _with_temperature(g, weather, year)
    has_t = F.col("t").isNotNull()
    out = j.groupBy("country", "city", "day").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.coalesce(_sum_where(has_t, F.col("n")), F.lit(0)).cast("bigint").alias("with_temperature"),
        (_sum_where(has_t, F.col("n") * F.col("t")) / _sum_where(has_t, F.col("n"))).alias("mean_tmpr_c"),
    )
    return out


def revenue_by_temperature_band(receipts: DataFrame, weather: DataFrame, width: float = 5.0, year: int = DEFAULT_YEAR) -> DataFrame:
    """Receipts and revenue of ``year`` per country and temperature band, per active restaurant-day."""
    r = _receipt_cells(receipts, year)
    g = r.groupBy("country", "id", *CELL_DAY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_cost").alias("gross"), F.sum(real_total_cost("total_cost", "discount")).alias("net")
    )
    j = _with_temperature(g, weather, year, "inner").withColumn(
        "band", (F.floor(F.col("t") / width) * width).cast("double")
    )
    out = j.groupBy("country", "band").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.sum("gross").alias("gross"),
        F.sum("net").alias("net"),
        F.count_distinct("id", "day").alias("restaurant_days"),
    )
    return out.withColumn("receipts_per_restaurant_day", F.col("receipts") / F.col("restaurant_days"))


def order_size_mix_by_temperature_band(receipts: DataFrame, weather: DataFrame, width: float = 5.0, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of each order size within each temperature band of ``year``."""
    r = _receipt_cells(receipts, year).withColumn("order_size", order_size(items_count("total_cost")))
    g = r.groupBy("order_size", *CELL_DAY).agg(F.count(F.lit(1)).alias("n"))
    j = _with_temperature(g, weather, year, "inner").withColumn(
        "band", (F.floor(F.col("t") / width) * width).cast("double")
    )
    out = j.groupBy("band", "order_size").agg(F.sum("n").cast("bigint").alias("receipts"))
    return out.withColumn("share", F.col("receipts") / F.sum("receipts").over(Window.partitionBy("band")))


def restaurant_day_temperatures(
    receipts: DataFrame, weather: DataFrame, year: int | None = DEFAULT_YEAR, keys: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Per restaurant-day of ``year`` (None: of all years): ``receipts`` and ``t``, the mean of its receipts' temperatures (null if none)."""
    r = _receipt_cells(receipts, year)
    g = r.groupBy(*keys, *CELL_DAY).agg(F.count(F.lit(1)).alias("n"))
    j = _with_temperature(g, weather, year)
    has_t = F.col("t").isNotNull()
    mean = _sum_where(has_t, F.col("n") * F.col("t")) / _sum_where(has_t, F.col("n"))
    # Equal temperatures keep their exact value: a weighted mean would differ in the last bit from day to day.
    return j.groupBy(*keys, "day").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.when(F.min("t") == F.max("t"), F.min("t")).otherwise(mean).alias("t"),
    )


def weather_adjusted_performance(receipts: DataFrame, weather: DataFrame, width: float = 5.0, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per restaurant and month of ``year``: receipts against those expected from its usual level, weekdays and weather.

    A restaurant's usual level is its mean receipts on days with a temperature.  All restaurants
    together show how much a weekday at a temperature band lifts or lowers that level.
    """
    days = restaurant_day_temperatures(receipts, weather, year).where(F.col("t").isNotNull())
    own = Window.partitionBy("id")  # at most a year of days
    days = days.select(
        "id",
        F.trunc("day", "month").alias("month"),
        "receipts",
        F.avg("receipts").over(own).alias("usual"),
        F.weekday("day").alias("weekday"),
        F.floor(F.round("t", 6) / width).alias("band"),
    )
    factors = days.groupBy("weekday", "band").agg(F.avg(F.col("receipts") / F.col("usual")).alias("factor"))
    out = days.join(factors, ["weekday", "band"]).groupBy("id", "month").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("receipts").alias("receipts"),
        F.sum(F.col("usual") * F.col("factor")).alias("expected"),
    )
    return out.withColumn("performance", F.col("receipts") / F.col("expected"))


def receipts_once(receipts: DataFrame) -> DataFrame:
    """One row per receipt id, with ``settled``: whether its rows agree on restaurant, place, amounts and time.

    Values are those of the settled receipts; a receipt without a time is never settled.
    Plain minima and maxima combine before the shuffle, however often a receipt was repeated.
    """
    columns = ("id", "lat", "lng", "total_cost", "discount", "date_time")
    bounds = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max), ("n", F.count))]
    rows = receipts.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n_rows"), *bounds)
    settled = F.col("n_date_time") > 0
    for c in columns:
        filled = (F.col(f"n_{c}") == F.col("n_rows")) & (F.col(f"min_{c}") == F.col(f"max_{c}"))
        settled = settled & F.coalesce(filled | (F.col(f"n_{c}") == 0), F.lit(False))
    return rows.select("receipt_id", *[F.col(f"max_{c}").alias(c) for c in columns], settled.alias("settled"))


def restaurant_day_report(settled: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per restaurant and day of ``year``: order sizes, net revenue, temperature and promotion flag.

    ``settled`` holds each receipt once.  Orders with an erroneous cost are counted, but bring no revenue.
    """
    r = _receipt_cells(settled, year).withColumn("order_size", order_size(items_count("total_cost")))
    usable = F.col("order_size") != "Erroneous"
    sizes = {name: F.count_if(F.col("order_size") == label) for label, name in SIZE_COUNT_COLUMNS.items()}
    cells = r.groupBy("id", *CELL_DAY).agg(
        F.count(F.lit(1)).alias("receipts"),
        *[count.alias(name) for name, count in sizes.items()],
        _sum_where(usable, real_total_cost("total_cost", "discount")).alias("net_revenue"),
    )
    warm = F.col("t").isNotNull()
    mean = _sum_where(warm, F.col("receipts") * F.col("t")) / _sum_where(warm, F.col("receipts"))
    days = _with_temperature(cells, weather, year).groupBy("id", F.col("day").alias("date")).agg(
        *[F.sum(name).alias(name) for name in ("receipts", *sizes, "net_revenue")], F.round(mean, 6).alias("avg_tmpr_c")
    )
    return days.select(
        "id",
        "date",
        "receipts",
        *sizes,
        most_popular("tiny_orders", "small_orders", "medium_orders", "large_orders").alias("most_popular_order_type"),
        "net_revenue",
        "avg_tmpr_c",
        F.coalesce(F.col("avg_tmpr_c") > WARM_C, F.lit(False)).alias("promo_cold_drinks"),
    )


def write_restaurant_days(
    receipts: DataFrame, weather: DataFrame, table: str, set_aside: str, year: int = DEFAULT_YEAR
) -> None:
    """Replace the restaurant-day report at ``table``, and write all rows of unsettled receipts to ``set_aside``.

    Receipts are brought together once, in the session's scratch folder; both outputs read that.
    """
    work = f"{scratch_dir(receipts.sparkSession, 'receipts-once')}/rows"
    rows = receipts_once(receipts)
    rows.write.partitionBy("settled").parquet(work)
    once = receipts.sparkSession.read.schema(rows.schema).parquet(work)
    unsettled = once.where("not settled").select("receipt_id")
    receipts.join(unsettled, "receipt_id", "left_semi").select(*receipts.columns).write.mode("overwrite").parquet(set_aside)
    restaurant_day_report(once.where("settled"), weather, year).write.mode("overwrite").parquet(table)


def warm_day_uplift(receipts: DataFrame, weather: DataFrame, warm_c: float = WARM_C, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per restaurant: mean receipts on warm days against other days of ``year`` with a temperature."""
    days = restaurant_day_temperatures(receipts, weather, year).where(F.col("t").isNotNull())
    warm = F.col("t") > warm_c
    out = days.groupBy("id").agg(
        F.count_if(warm).alias("warm_days"),
        F.count_if(~warm).alias("other_days"),
        F.avg(F.when(warm, F.col("receipts"))).alias("warm_avg"),
        F.avg(F.when(~warm, F.col("receipts"))).alias("other_avg"),
    )
    return out.withColumn("uplift", F.col("warm_avg") / F.col("other_avg"))


def temperature_demand_correlation(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per restaurant: Pearson correlation of day temperature and daily receipts over ``year``."""
    days = restaurant_day_temperatures(receipts, weather, year).where(F.col("t").isNotNull())
    y = F.col("receipts").cast("double")
    out = days.groupBy("id").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop("t", y).alias("cxy"),
        F.var_pop("t").alias("vx"),
        F.var_pop(y).alias("vy"),
        (F.min("t") < F.max("t")).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
    )
    # Built from population moments behind a guard: Spark's corr raises on zero variance under ANSI mode.
    ok = (F.col("days") >= 3) & F.col("x_varies") & F.col("y_varies")
    r = F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))
    return out.select("id", "days", F.when(ok, r).alias("correlation"))


def demand_temperature_regression(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per franchise: least-squares line of receipts per restaurant-day against day temperature in ``year``."""
    obs = restaurant_day_temperatures(receipts, weather, year, keys=("franchise_id", "id")).where(F.col("t").isNotNull())
    y = F.col("receipts").cast("double")
    out = obs.groupBy("franchise_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, "t").alias("slope"),
        F.regr_intercept(y, "t").alias("intercept"),
        F.regr_r2(y, "t").alias("r2"),
        (F.min("t") < F.max("t")).alias("x_varies"),
    )
    ok = (F.col("n") >= 3) & F.col("x_varies")
    return out.select(
        "franchise_id", "n", *[F.when(ok, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")]
    )


def _weather_keys(weather: DataFrame, year: int) -> DataFrame:
    w = filter_year(weather.select("lat", "lng", "wthr_date"), "wthr_date", year)
    w = w.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    return w.select(F.col("wthr_date").alias("day"), snap("lat").alias("clat"), snap("lng").alias("clng")).distinct()


def unmatched_receipts(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Receipts of ``year`` with no reading of their cell on their day, with the reason."""
    r = _receipt_cells(receipts, year)
    missing = r.join(_weather_keys(weather, year), list(CELL_DAY), "left_anti")
    reason = F.when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("no_coordinates")).otherwise(F.lit("no_reading"))
    return missing.select("receipt_id", "id", "day", F.col("clat").alias("lat"), F.col("clng").alias("lng"), reason.alias("reason"))


def match_rate_by_city(receipts: DataFrame, weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per country and city: the share of receipts of ``year`` that find a reading of their cell and day."""
    r = _receipt_cells(receipts, year)
    g = r.groupBy("country", "city", *CELL_DAY).agg(F.count(F.lit(1)).alias("n"))
    keys = _weather_keys(weather, year).withColumn("hit", F.lit(True))
    j = g.join(keys, list(CELL_DAY), "left")
    out = j.groupBy("country", "city").agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
    )
    return out.withColumn("match_rate", F.col("matched") / F.col("receipts"))


def asof_weather_fill(receipts: DataFrame, weather: DataFrame, max_lag_days: int = 3, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each receipt of ``year`` with its cell's temperature on its day, or the latest earlier day within the lag.

    The look-back is a fixed number of days, so each distinct receipt
    cell-day is expanded to its candidate days and equi-joined with the
    cell-day temperatures; the latest candidate wins.  Readings after the
    receipt's day never count.
    """
    r = _receipt_cells(receipts, year)
    keys = r.where(F.col("clat").isNotNull() & F.col("clng").isNotNull()).select(*CELL_DAY).distinct()
    candidates = keys.select(*CELL_DAY, F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))).alias("lag"))
    candidates = candidates.withColumn("wday", F.date_sub("day", F.col("lag")))
    wday = as_date(weather, "wthr_date")
    first = F.date_sub(F.lit(f"{year}-01-01").cast("date"), max_lag_days)
    temps = cell_day_temperature(weather.where((wday >= first) & (wday <= F.lit(f"{year}-12-31").cast("date")))).select(
        F.col("wthr_date").alias("wday"), F.col("lat").alias("clat"), F.col("lng").alias("clng"), F.col("avg_tmpr_c").alias("t")
    )
    hits = candidates.join(temps, ["wday", "clat", "clng"], "inner")
    best = hits.groupBy(*CELL_DAY).agg(F.min(F.struct("lag", "wday", "t")).alias("b"))
    j = r.join(best, list(CELL_DAY), "left")
    return j.select(
        "receipt_id",
        "id",
        "day",
        F.col("b.wday").alias("weather_day"),
        F.col("b.lag").cast("int").alias("lag_days"),
        F.col("b.t").alias("avg_tmpr_c"),
    )


_Y = in_year_sql("date_time", DEFAULT_YEAR)
_W_Y = in_year_sql("wthr_date", DEFAULT_YEAR, "date")
_RLAT, _RLNG = snap_sql("lat"), snap_sql("lng")
_VALID = "lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)"
_TEMPS = (
    f"(SELECT wthr_date AS day, {_RLAT} AS clat, {_RLNG} AS clng, avg(avg_tmpr_c) AS t "
    f"FROM (SELECT DISTINCT * FROM weather WHERE {_VALID}) GROUP BY 1, 2, 3)"
)
_RT = f"""(SELECT r.*, t.t FROM (SELECT *, CAST(date_time AS DATE) AS day, {_RLAT} AS clat, {_RLNG} AS clng
                            FROM receipts WHERE {_Y}) r
          LEFT JOIN {_TEMPS} t ON r.day = t.day AND r.clat = t.clat AND r.clng = t.clng)"""
_NET = "total_cost - total_cost * discount"

# Reference SQL (DuckDB) for city_daily_sales_weather over views ``receipts`` and ``weather``.
CITY_DAILY_SALES_WEATHER_SQL = f"""
SELECT country, city, day, count(*) AS receipts, sum(total_cost) AS gross, sum({_NET}) AS net,
       count(t) AS with_temperature, avg(t) AS mean_tmpr_c
FROM {_RT} GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) for revenue_by_temperature_band.
REVENUE_BY_TEMPERATURE_BAND_SQL = f"""
SELECT country, CAST(5 * floor(t / 5) AS DOUBLE) AS band, count(*) AS receipts, sum(total_cost) AS gross,
       sum({_NET}) AS net, count(DISTINCT (id, day)) AS restaurant_days,
       count(*) / count(DISTINCT (id, day)) AS receipts_per_restaurant_day
FROM {_RT} WHERE t IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for order_size_mix_by_temperature_band.
ORDER_SIZE_MIX_BY_TEMPERATURE_BAND_SQL = f"""
WITH g AS (SELECT CAST(5 * floor(t / 5) AS DOUBLE) AS band, {cost_size_sql('total_cost')} AS order_size,
                  count(*) AS receipts FROM {_RT} WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT *, receipts / sum(receipts) OVER (PARTITION BY band) AS share FROM g
"""

_DAYS = f"(SELECT franchise_id, id, day, count(*) AS receipts, avg(t) AS t FROM {_RT} GROUP BY 1, 2, 3)"
_ID_DAYS = f"(SELECT id, day, count(*) AS receipts, avg(t) AS t FROM {_RT} GROUP BY 1, 2)"

# Reference SQL (DuckDB) for warm_day_uplift.
WARM_DAY_UPLIFT_SQL = f"""
SELECT id, count(CASE WHEN t > 25 THEN 1 END) AS warm_days, count(CASE WHEN t <= 25 THEN 1 END) AS other_days,
       avg(CASE WHEN t > 25 THEN receipts END) AS warm_avg, avg(CASE WHEN t <= 25 THEN receipts END) AS other_avg,
       avg(CASE WHEN t > 25 THEN receipts END) / avg(CASE WHEN t <= 25 THEN receipts END) AS uplift
FROM {_ID_DAYS} WHERE t IS NOT NULL GROUP BY id
"""

# Reference SQL (DuckDB) for temperature_demand_correlation.
TEMPERATURE_DEMAND_CORRELATION_SQL = f"""
SELECT id, count(*) AS days,
       CASE WHEN count(*) >= 3 AND var_samp(t) > 0 AND var_samp(receipts) > 0 THEN corr(t, receipts) END AS correlation
FROM {_ID_DAYS} WHERE t IS NOT NULL GROUP BY id
"""

# Reference SQL (DuckDB) for demand_temperature_regression.
DEMAND_TEMPERATURE_REGRESSION_SQL = f"""
SELECT franchise_id, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(t) > 0 THEN regr_slope(receipts, t) END AS slope,
       CASE WHEN count(*) >= 3 AND var_pop(t) > 0 THEN regr_intercept(receipts, t) END AS intercept,
       CASE WHEN count(*) >= 3 AND var_pop(t) > 0 THEN regr_r2(receipts, t) END AS r2
FROM {_DAYS} WHERE t IS NOT NULL GROUP BY franchise_id
"""

_WKEYS = f"(SELECT DISTINCT wthr_date AS day, {_RLAT} AS clat, {_RLNG} AS clng FROM weather WHERE {_W_Y} AND lat IS NOT NULL AND lng IS NOT NULL)"

# Reference SQL (DuckDB) for unmatched_receipts.
UNMATCHED_RECEIPTS_SQL = f"""
SELECT receipt_id, id, day, clat AS lat, clng AS lng,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'no_coordinates' ELSE 'no_reading' END AS reason
FROM (SELECT *, CAST(date_time AS DATE) AS day, {_RLAT} AS clat, {_RLNG} AS clng FROM receipts WHERE {_Y}) r
WHERE NOT EXISTS (SELECT 1 FROM {_WKEYS} w WHERE w.day = r.day AND w.clat = r.clat AND w.clng = r.clng)
"""

# Reference SQL (DuckDB) for match_rate_by_city.
MATCH_RATE_BY_CITY_SQL = f"""
SELECT country, city, count(*) AS receipts, count(w.day) AS matched, count(w.day) / count(*) AS match_rate
FROM (SELECT *, CAST(date_time AS DATE) AS day, {_RLAT} AS clat, {_RLNG} AS clng FROM receipts WHERE {_Y}) r
LEFT JOIN {_WKEYS} w ON w.day = r.day AND w.clat = r.clat AND w.clng = r.clng
GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for asof_weather_fill.
ASOF_WEATHER_FILL_SQL = f"""
WITH r AS (SELECT *, CAST(date_time AS DATE) AS day, {_RLAT} AS clat, {_RLNG} AS clng FROM receipts WHERE {_Y}),
     best AS (SELECT r.receipt_id, r.id, r.day, r.clat, r.clng,
                     (SELECT max(t.day) FROM {_TEMPS} t WHERE t.clat = r.clat AND t.clng = r.clng
                        AND t.day <= r.day AND t.day >= r.day - 3) AS weather_day
              FROM r)
SELECT b.receipt_id, b.id, b.day, b.weather_day, CAST(b.day - b.weather_day AS INT) AS lag_days, t.t AS avg_tmpr_c
FROM best b LEFT JOIN {_TEMPS} t ON t.clat = b.clat AND t.clng = b.clng AND t.day = b.weather_day
"""

# Reference SQL (DuckDB) for weather_adjusted_performance.
WEATHER_ADJUSTED_PERFORMANCE_SQL = f"""
WITH d AS (SELECT id, day, receipts, dayofweek(day) AS weekday, floor(round(t, 6) / 5) AS band,
                  avg(receipts) OVER (PARTITION BY id) AS usual FROM {_ID_DAYS} WHERE t IS NOT NULL),
     f AS (SELECT weekday, band, avg(receipts / usual) AS factor FROM d GROUP BY ALL)
SELECT id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days, CAST(sum(receipts) AS BIGINT) AS receipts,
       sum(usual * factor) AS expected, sum(receipts) / sum(usual * factor) AS performance
FROM d JOIN f USING (weekday, band) GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for restaurant_day_report over all receipts.
RESTAURANT_DAY_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT receipt_id, id, lat, lng, total_cost, discount, date_time FROM receipts),
     s AS (SELECT *, CAST(date_time AS DATE) AS date, {_RLAT} AS clat, {_RLNG} AS clng, {cost_size_sql('total_cost')} AS size
           FROM v WHERE {_Y} AND receipt_id IN (SELECT receipt_id FROM v GROUP BY 1 HAVING count(*) = 1)),
     d AS (SELECT id, date, count(*) AS receipts,
                  {", ".join(f"count(*) FILTER (size = '{label}') AS {name}" for label, name in SIZE_COUNT_COLUMNS.items())},
                  sum({_NET}) FILTER (size <> 'Erroneous') AS net_revenue, round(avg(t.t), 6) AS avg_tmpr_c
           FROM s LEFT JOIN {_TEMPS} t ON s.date = t.day AND s.clat = t.clat AND s.clng = t.clng GROUP BY 1, 2)
SELECT id, date, receipts, {", ".join(SIZE_COUNT_COLUMNS.values())},
       {most_popular_sql(*list(SIZE_COUNT_COLUMNS.values())[1:])} AS most_popular_order_type,
       net_revenue, avg_tmpr_c, coalesce(avg_tmpr_c > 25, false) AS promo_cold_drinks
FROM d
"""

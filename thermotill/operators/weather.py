"""Weather readings: cleaning, per-cell daily temperatures and climate reports.

A cell is a point rounded to 0.01 degree (see :func:`thermotill.functions.snap`).
Readings of different stations in one cell count together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.geo import snap
from thermotill.functions.sqltext import snap_sql
from thermotill.operators.enrich import DEFAULT_YEAR, WEATHER_COLUMNS, filter_year

WARM_C = 25.0


def valid_temperature(column: str = "avg_tmpr_c") -> Column:
    """True for a temperature that is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(F.col(column))


def located_readings(weather: DataFrame) -> DataFrame:
    """Readings with latitude, longitude and date, identical rows once."""
    w = weather.select(*WEATHER_COLUMNS)
    return w.where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("wthr_date").isNotNull()).distinct()


def usable_readings(weather: DataFrame) -> DataFrame:
    """Located readings with a real temperature, identical rows once.

    ``distinct`` combines map-side, so even a block of copies holding a large
    share of all rows is collapsed before it is shuffled.
    """
    w = weather.select(*WEATHER_COLUMNS)
    return w.where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("wthr_date").isNotNull() & valid_temperature()
    ).distinct()


def with_cell(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Replace ``lat`` and ``lng`` with the 0.01-degree cell they fall in."""
    return df.withColumns({lat: snap(lat), lng: snap(lng)})


def cell_day_temperature(weather: DataFrame, year: int | None = None) -> DataFrame:
    """One temperature per cell and day: the mean of its usable readings.

    Returns ``lat``, ``lng`` (the cell), ``wthr_date`` and ``avg_tmpr_c``.
    With ``year`` only that calendar year is kept.
    """
    w = usable_readings(weather)
    if year is not None:
        w = filter_year(w, "wthr_date", year)
    return with_cell(w).groupBy("lat", "lng", "wthr_date").agg(F.avg("avg_tmpr_c").alias("avg_tmpr_c"))


def weather_cell_day_mean(weather: DataFrame) -> DataFrame:
    """Deduplicated daily weather: one row per cell and day with reading count, mean, min and max."""
    w = with_cell(located_readings(weather))
    t = F.when(valid_temperature(), F.col("avg_tmpr_c"))
    return w.groupBy("lat", "lng", "wthr_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(t).alias("avg_tmpr_c"),
        F.min(t).alias("min_tmpr_c"),
        F.max(t).alias("max_tmpr_c"),
    )


def weather_reading_conflicts(weather: DataFrame) -> DataFrame:
    """Cells and days with two or more readings, told apart as repeats or conflicts.

    ``n_distinct_temps`` counts distinct temperatures where null and NaN each
    count as one value; ``kind`` is ``repeat`` when that is 1, else ``conflict``.
    """
    w = weather.select("lat", "lng", "wthr_date", "avg_tmpr_c").where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("wthr_date").isNotNull()
    )
    t = F.when(valid_temperature(), F.col("avg_tmpr_c"))
    grouped = with_cell(w).groupBy("lat", "lng", "wthr_date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        (
            F.count_distinct("avg_tmpr_c") + F.max(F.col("avg_tmpr_c").isNull().cast("int"))
        ).cast("bigint").alias("n_distinct_temps"),
        F.min(t).alias("min_tmpr_c"),
        F.max(t).alias("max_tmpr_c"),
    )
    return grouped.where(F.col("n_readings") >= 2).withColumn(
        "kind", F.when(F.col("n_distinct_temps") == 1, F.lit("repeat")).otherwise(F.lit("conflict"))
    )


def weather_coverage_gaps(weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per cell, each run of days of ``year`` without a usable reading.

    A cell exists when it has any located reading.  The day before and the day
    after the year are added as covered sentinels, so every gap lies between
    two consecutive covered days of the cell.
    """
    located = weather.select("lat", "lng", "wthr_date", "avg_tmpr_c").where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    located = with_cell(located)
    cells = located.select("lat", "lng").distinct()
    covered = filter_year(located.where(valid_temperature()), "wthr_date", year).select(
        "lat", "lng", F.col("wthr_date").alias("d")
    )
    sentinels = cells.select(
        "lat",
        "lng",
        F.explode(
            F.array(F.expr(f"DATE '{year - 1}-12-31'"), F.expr(f"DATE '{year + 1}-01-01'"))
        ).alias("d"),
    )
    days = covered.unionByName(sentinels).distinct()
    w = Window.partitionBy("lat", "lng").orderBy("d")
    stepped = days.withColumn("prev", F.lag("d").over(w))
    gaps = stepped.where(F.datediff("d", "prev") > 1)
    return gaps.select(
        "lat",
        "lng",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("d", 1).alias("gap_end"),
        (F.datediff("d", "prev") - 1).cast("int").alias("days"),
    )


def monthly_climate_by_cell(weather: DataFrame) -> DataFrame:
    """Per cell and month: days with a reading, mean, min and max of day temperatures, warm and freezing days."""
    days = cell_day_temperature(weather)
    t = F.col("avg_tmpr_c")
    return days.groupBy("lat", "lng", F.trunc("wthr_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(t).alias("mean_tmpr_c"),
        F.min(t).alias("min_tmpr_c"),
        F.max(t).alias("max_tmpr_c"),
        F.count_if(t > WARM_C).alias("warm_days"),
        F.count_if(t <= 0.0).alias("freezing_days"),
    )


def heatwave_streaks(weather: DataFrame, min_days: int = 3, warm_c: float = WARM_C) -> DataFrame:
    """Runs of at least ``min_days`` consecutive warm days (above ``warm_c``) per cell.

    Consecutive days keep ``day - row_number`` constant, which labels each run.
    """
    warm = cell_day_temperature(weather).where(F.col("avg_tmpr_c") > warm_c)
    w = Window.partitionBy("lat", "lng").orderBy("wthr_date")
    labelled = warm.withColumn("run", F.date_sub("wthr_date", F.row_number().over(w)))
    runs = labelled.groupBy("lat", "lng", "run").agg(
        F.min("wthr_date").alias("start_day"),
        F.max("wthr_date").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("avg_tmpr_c").alias("peak_tmpr_c"),
    )
    return runs.where(F.col("days") >= min_days).drop("run")


def temperature_gap_fill(weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Linear interpolation of the days of ``year`` a cell misses between two covered days.

    Only days strictly between covered days are filled; ``gap_days`` is the
    length of the gap the day lies in.
    """
    days = cell_day_temperature(weather, year)
    w = Window.partitionBy("lat", "lng").orderBy("wthr_date")
    spans = days.select(
        "lat",
        "lng",
        F.col("wthr_date").alias("a"),
        F.col("avg_tmpr_c").alias("ta"),
        F.lead("wthr_date").over(w).alias("b"),
        F.lead("avg_tmpr_c").over(w).alias("tb"),
    ).where(F.datediff("b", "a") > 1)
    filled = spans.select(
        "*", F.explode(F.sequence(F.date_add("a", 1), F.date_sub("b", 1))).alias("day")
    )
    span = F.datediff("b", "a")
    return filled.select(
        "lat",
        "lng",
        "day",
        (F.col("ta") + (F.col("tb") - F.col("ta")) * F.datediff("day", "a") / span).alias("avg_tmpr_c"),
        (span - 1).cast("int").alias("gap_days"),
    )


def weather_extremes_top_k(weather: DataFrame, k: int = 5, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ``k`` hottest cell-days of ``year`` per country, ties to earlier day, then smaller lat, lng.

    Ranking with ``row_number() <= k`` lets Spark keep only the top ``k`` per
    country in each map task before the shuffle, so a country holding most of
    the readings does not overload one task.
    """
    w = with_cell(filter_year(usable_readings(weather), "wthr_date", year))
    per_cell_day = w.groupBy("country", "lat", "lng", "wthr_date").agg(F.avg("avg_tmpr_c").alias("avg_tmpr_c"))
    order = Window.partitionBy("country").orderBy(
        F.col("avg_tmpr_c").desc(), F.col("wthr_date").asc(), F.col("lat").asc(), F.col("lng").asc()
    )
    ranked = per_cell_day.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "lat", "lng", "wthr_date", "avg_tmpr_c")


def weather_quarantine(weather: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every reading with the list of checks it fails and whether it is valid.

    Codes, in order: ``null_coordinates``, ``null_date``, ``out_of_year``,
    ``no_temperature``.  Repeats, spellings and extreme values are not judged.
    """
    d = F.col("wthr_date")
    out_of_year = d.isNotNull() & (
        (d < F.expr(f"DATE '{year}-01-01'")) | (d >= F.expr(f"DATE '{year + 1}-01-01'"))
    )
    checks = F.array_compact(
        F.array(
            F.when(F.col("lat").isNull() | F.col("lng").isNull(), F.lit("null_coordinates")),
            F.when(d.isNull(), F.lit("null_date")),
            F.when(out_of_year, F.lit("out_of_year")),
            F.when(~valid_temperature() | F.col("avg_tmpr_c").isNull(), F.lit("no_temperature")),
        )
    )
    return weather.select(*WEATHER_COLUMNS).withColumn("reasons", checks).withColumn(
        "valid", F.size("reasons") == 0
    )


_LAT, _LNG = snap_sql("lat"), snap_sql("lng")
_VALID_T = "avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)"
_USABLE = f"(SELECT DISTINCT * FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL AND {_VALID_T})"
_T = f"CASE WHEN {_VALID_T} THEN avg_tmpr_c END"

# Reference SQL (DuckDB) for weather_cell_day_mean over view ``weather``.
WEATHER_CELL_DAY_MEAN_SQL = f"""
SELECT {_LAT} AS lat, {_LNG} AS lng, wthr_date, count(*) AS n_readings,
       avg({_T}) AS avg_tmpr_c, min({_T}) AS min_tmpr_c, max({_T}) AS max_tmpr_c
FROM (SELECT DISTINCT * FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL)
GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) for weather_reading_conflicts.
WEATHER_READING_CONFLICTS_SQL = f"""
SELECT * , CASE WHEN n_distinct_temps = 1 THEN 'repeat' ELSE 'conflict' END AS kind FROM (
  SELECT {_LAT} AS lat, {_LNG} AS lng, wthr_date, count(*) AS n_readings,
         count(DISTINCT avg_tmpr_c) + max(CASE WHEN avg_tmpr_c IS NULL THEN 1 ELSE 0 END) AS n_distinct_temps,
         min({_T}) AS min_tmpr_c, max({_T}) AS max_tmpr_c
  FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL
  GROUP BY 1, 2, 3) g
WHERE n_readings >= 2
"""

_CELL_DAY = f"(SELECT {_LAT} AS lat, {_LNG} AS lng, wthr_date, avg(avg_tmpr_c) AS t FROM {_USABLE} GROUP BY 1, 2, 3)"

# Reference SQL (DuckDB) for monthly_climate_by_cell.
MONTHLY_CLIMATE_BY_CELL_SQL = f"""
SELECT lat, lng, CAST(date_trunc('month', wthr_date) AS DATE) AS month, count(*) AS days,
       avg(t) AS mean_tmpr_c, min(t) AS min_tmpr_c, max(t) AS max_tmpr_c,
       count(CASE WHEN t > 25 THEN 1 END) AS warm_days, count(CASE WHEN t <= 0 THEN 1 END) AS freezing_days
FROM {_CELL_DAY} GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) for heatwave_streaks.
HEATWAVE_STREAKS_SQL = f"""
WITH warm AS (SELECT *, wthr_date - CAST(row_number() OVER (PARTITION BY lat, lng ORDER BY wthr_date) AS INT) AS run
              FROM {_CELL_DAY} WHERE t > 25)
SELECT lat, lng, min(wthr_date) AS start_day, max(wthr_date) AS end_day, CAST(count(*) AS INT) AS days,
       max(t) AS peak_tmpr_c
FROM warm GROUP BY lat, lng, run HAVING count(*) >= 3
"""

# Reference SQL (DuckDB) for temperature_gap_fill.
TEMPERATURE_GAP_FILL_SQL = f"""
WITH d AS (SELECT * FROM {_CELL_DAY} WHERE wthr_date >= DATE '2022-01-01' AND wthr_date < DATE '2023-01-01'),
     s AS (SELECT lat, lng, wthr_date AS a, t AS ta,
                  lead(wthr_date) OVER (PARTITION BY lat, lng ORDER BY wthr_date) AS b,
                  lead(t) OVER (PARTITION BY lat, lng ORDER BY wthr_date) AS tb FROM d)
SELECT lat, lng, CAST(g.day AS DATE) AS day,
       ta + (tb - ta) * (CAST(g.day AS DATE) - a) / (b - a) AS avg_tmpr_c, CAST(b - a - 1 AS INT) AS gap_days
FROM s, LATERAL (SELECT unnest(generate_series(a + 1, b - 1, INTERVAL 1 DAY)) AS day) g
WHERE b - a > 1
"""

# Reference SQL (DuckDB) for weather_coverage_gaps.
WEATHER_COVERAGE_GAPS_SQL = f"""
WITH located AS (SELECT {_LAT} AS lat, {_LNG} AS lng, wthr_date, avg_tmpr_c FROM weather
                 WHERE lat IS NOT NULL AND lng IS NOT NULL),
     cells AS (SELECT DISTINCT lat, lng FROM located),
     days AS (SELECT lat, lng, wthr_date AS d FROM located
              WHERE {_VALID_T} AND wthr_date >= DATE '2022-01-01' AND wthr_date < DATE '2023-01-01'
              UNION SELECT lat, lng, DATE '2021-12-31' FROM cells
              UNION SELECT lat, lng, DATE '2023-01-01' FROM cells),
     s AS (SELECT lat, lng, d, lag(d) OVER (PARTITION BY lat, lng ORDER BY d) AS prev FROM days)
SELECT lat, lng, CAST(prev + 1 AS DATE) AS gap_start, CAST(d - 1 AS DATE) AS gap_end, CAST(d - prev - 1 AS INT) AS days
FROM s WHERE d - prev > 1
"""

# Reference SQL (DuckDB) for weather_extremes_top_k.
WEATHER_EXTREMES_TOP_K_SQL = f"""
WITH c AS (SELECT country, {_LAT} AS lat, {_LNG} AS lng, wthr_date, avg(avg_tmpr_c) AS avg_tmpr_c
           FROM {_USABLE} WHERE wthr_date >= DATE '2022-01-01' AND wthr_date < DATE '2023-01-01'
           GROUP BY 1, 2, 3, 4),
     r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY avg_tmpr_c DESC, wthr_date, lat, lng) AS rank FROM c)
SELECT country, CAST(rank AS INT) AS rank, lat, lng, wthr_date, avg_tmpr_c FROM r WHERE rank <= 5
"""

# Reference SQL (DuckDB) for weather_quarantine.
WEATHER_QUARANTINE_SQL = """
SELECT lng, lat, avg_tmpr_c, wthr_date, city, country, reasons, len(reasons) = 0 AS valid FROM (
  SELECT *, list_filter([
      CASE WHEN lat IS NULL OR lng IS NULL THEN 'null_coordinates' END,
      CASE WHEN wthr_date IS NULL THEN 'null_date' END,
      CASE WHEN wthr_date IS NOT NULL AND (wthr_date < DATE '2022-01-01' OR wthr_date >= DATE '2023-01-01')
           THEN 'out_of_year' END,
      CASE WHEN avg_tmpr_c IS NULL OR isnan(avg_tmpr_c) THEN 'no_temperature' END], lambda x: x IS NOT NULL) AS reasons
  FROM weather)
"""

"""Restaurants as series of daily receipts: lasting shifts, and restaurants that move alike.

A series has one number for every day of a year, 0 on days without receipts, so it
has the same small size for every restaurant, however many receipts it took.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.sqltext import in_year_sql
from thermotill.operators.enrich import DEFAULT_YEAR, as_date, filter_year

MIN_PART_DAYS = 28
CONTROLS = 5
BLOCK_ROWS = 1000


def daily_series(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per restaurant: ``series``, its receipts on each day of ``year``, and ``places``, where it had receipts.

    A place is a country and a city, without outer spaces and in lower case; receipts lacking one have no place.
    """
    place = F.struct("country", F.lower(F.trim("city")).alias("city"))
    rows = filter_year(receipts, "date_time", year)
    day = F.datediff(as_date(rows, "date_time"), F.lit(date(year, 1, 1)))
    days = rows.groupBy("id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.expr("country is not null and city is not null"), place)).alias("places")
    )
    counts = F.map_from_entries(F.collect_list(F.struct("day", "n")))
    length = (date(year + 1, 1, 1) - date(year, 1, 1)).days
    restaurants = days.groupBy("id").agg(counts.alias("counts"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    every_day = F.sequence(F.lit(0), F.lit(length - 1))
    series = F.transform(every_day, lambda d: F.coalesce(F.try_element_at("counts", d), F.lit(0).cast("long")))
    return restaurants.select("id", series.alias("series"), "places")


def _varying(series: DataFrame) -> DataFrame:
    return series.where(F.array_min("series") < F.array_max("series"))


def demand_level_shifts(receipts: DataFrame, year: int = DEFAULT_YEAR, min_days: int = MIN_PART_DAYS) -> DataFrame:
    """Per restaurant, the day of ``year`` that best splits its daily receipts into two levels.

    ``explained`` is the part of the series' squared deviations that two means instead of one
    account for.  It follows from whole-number sums up to each day, so equal splits stay equal.
    Restaurants with the same number of receipts every day have no row.
    """
    exact = "decimal(38, 0)"
    series = _varying(daily_series(receipts, year).select("id", "series"))
    squares = F.aggregate("series", F.lit(0).cast(exact), lambda a, x: (a + x.cast("decimal(18, 0)") * x).cast(exact))
    total = F.aggregate("series", F.lit(0).cast("long"), lambda a, x: a + x)
    series = series.select("id", "series", F.size("series").alias("days"), total.alias("total"), squares.alias("squares"))
    square = F.col("total").cast("decimal(18, 0)") * F.col("total").cast("decimal(18, 0)")
    series = series.withColumn("spread", (F.col("squares") * F.col("days") - square).cast("double"))
    days = series.select("id", "days", "total", "spread", F.posexplode("series").alias("before", "n"))
    earlier = Window.partitionBy("id").orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.withColumn("sum_before", F.sum("n").over(earlier))
    splits = splits.where((F.col("before") >= min_days) & (F.col("days") - F.col("before") >= min_days))
    apart = (F.col("sum_before") * F.col("days") - F.col("total") * F.col("before")).cast("double")
    parts = (F.col("before") * (F.col("days") - F.col("before"))).cast("double")
    splits = splits.select(
        "id",
        F.round(apart * apart / (parts * F.col("spread")), 9).alias("explained"),
        F.date_add(F.lit(date(year, 1, 1)), F.col("before")).alias("shift_day"),
        (F.col("sum_before") / F.col("before")).alias("before_avg"),
        ((F.col("total") - F.col("sum_before")) / (F.col("days") - F.col("before"))).alias("after_avg"),
        (-F.col("before")).alias("earliest"),
    )
    split = F.struct("shift_day", "before_avg", "after_avg", "explained")
    best = splits.groupBy("id").agg(F.max_by(split, F.struct("explained", "earliest")).alias("best"))
    return best.select("id", "best.*")


def _most_alike(left: pd.DataFrame, right: pd.DataFrame, controls: int) -> pd.DataFrame:
    """For every restaurant of ``left``, the ``controls`` of ``right`` with the highest correlation."""

    def sums(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.stack(rows["series"]).astype(np.float64)
        total = x.sum(axis=1)
        return x, total, x.shape[1] * (x * x).sum(axis=1) - total * total

    (x, x_total, x_spread), (y, y_total, y_spread) = sums(left), sums(right)
    # Whole numbers up to the last division, so restaurants with equal series tie exactly.
    together = x.shape[1] * (x @ y.T) - np.outer(x_total, y_total)
    alike = np.round(together / np.sqrt(np.outer(x_spread, y_spread)), 9)
    ids, others = left["id"].to_numpy(), right["id"].to_numpy()
    alike[ids[:, None] == others[None, :]] = -np.inf
    order = np.lexsort((np.broadcast_to(others, alike.shape), -alike), axis=1)[:, :controls]
    best = np.take_along_axis(alike, order, axis=1)
    found = pd.DataFrame({"id": np.repeat(ids, order.shape[1]), "control_id": others[order].ravel(), "similarity": best.ravel()})
    return found[found["similarity"] > -np.inf]


def promotion_control_restaurants(
    receipts: DataFrame, year: int = DEFAULT_YEAR, controls: int = CONTROLS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """For each restaurant, the restaurants of its city whose daily receipts correlate most with its own.

    A city's restaurants are dealt into blocks of about ``block_rows``.  Each pair of blocks is one
    matrix product in one task, which passes on only the best few of each restaurant, so neither a
    large city nor its pairs ever come together.  Restaurants with a constant series take no part.
    """
    series = _varying(daily_series(receipts, year))
    members = series.select("id", "series", F.explode("places").alias("place"))
    sizes = members.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    members = members.join(sizes, "place").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tiles = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = tiles.select("place", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "id", "series")

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        first, second = tile[tile["block"] == tile["a"]], tile[tile["block"] == tile["b"]]
        if first.empty or second.empty:
            return pd.DataFrame({"id": [], "control_id": [], "similarity": []})
        found = _most_alike(first, second, controls)
        if tile["a"].iloc[0] == tile["b"].iloc[0]:
            return found
        return pd.concat([found, _most_alike(second, first, controls)])

    id_type = series.schema["id"].dataType.simpleString()
    found = tiles.groupBy("place", "a", "b").applyInPandas(compare, f"id {id_type}, control_id {id_type}, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "control_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= controls)
    return ranked.select("id", "rank", "control_id", "similarity")


_COUNTS = f"""
n AS (SELECT id, CAST(date_time AS DATE) AS day, count(*) AS n FROM receipts WHERE {in_year_sql('date_time', DEFAULT_YEAR)} GROUP BY 1, 2),
s AS (SELECT i.id, d.day, coalesce(n.n, 0) AS n
      FROM (SELECT DISTINCT id FROM n) i
      CROSS JOIN (SELECT CAST(unnest(range(DATE '{DEFAULT_YEAR}-01-01', DATE '{DEFAULT_YEAR + 1}-01-01', INTERVAL 1 DAY)) AS DATE) AS day) d
      LEFT JOIN n ON n.id = i.id AND n.day = d.day),
v AS (SELECT * FROM s WHERE id IN (SELECT id FROM s GROUP BY id HAVING min(n) < max(n)))"""

# Reference SQL (DuckDB) for demand_level_shifts.
DEMAND_LEVEL_SHIFTS_SQL = f"""
WITH {_COUNTS},
c AS (SELECT id, day, count(*) OVER b AS k, count(*) OVER a AS m, avg(n) OVER b AS before_avg, avg(n) OVER a AS after_avg,
             var_pop(n) OVER b * count(*) OVER b + var_pop(n) OVER a * count(*) OVER a AS inside,
             var_pop(n) OVER (PARTITION BY id) * count(*) OVER (PARTITION BY id) AS whole
      FROM v WINDOW b AS (PARTITION BY id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    a AS (PARTITION BY id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
e AS (SELECT *, round(1 - inside / whole, 9) AS explained FROM c WHERE k >= {MIN_PART_DAYS} AND m >= {MIN_PART_DAYS})
SELECT id, day AS shift_day, before_avg, after_avg, explained FROM e
QUALIFY row_number() OVER (PARTITION BY id ORDER BY explained DESC, day) = 1
"""

# Reference SQL (DuckDB) for promotion_control_restaurants.
PROMOTION_CONTROL_RESTAURANTS_SQL = f"""
WITH {_COUNTS},
p AS (SELECT DISTINCT id, country, lower(trim(city)) AS city FROM receipts
      WHERE {in_year_sql('date_time', DEFAULT_YEAR)} AND id IN (SELECT id FROM v)),
q AS (SELECT DISTINCT a.id, b.id AS control_id FROM p a JOIN p b ON a.country = b.country AND a.city = b.city AND a.id <> b.id),
r AS (SELECT q.id, q.control_id, round(corr(x.n, y.n), 9) AS similarity
      FROM q JOIN v x ON x.id = q.id JOIN v y ON y.id = q.control_id AND y.day = x.day GROUP BY 1, 2)
SELECT id, CAST(row_number() OVER w AS INT) AS rank, control_id, similarity
FROM r WINDOW w AS (PARTITION BY id ORDER BY similarity DESC, control_id) QUALIFY rank <= {CONTROLS}
"""

"""Matching restaurants to weather by geohash cell.

A 4-character geohash cell is 0.352 x 0.176 degrees, about 39 km x 20 km at
the equator.  Matching by cell has no date key, so each restaurant meets every
reading of its cell on every day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.geo import geohash_bits, geohash_from_indexes, geohash_indexes, haversine_km, with_geohash
from thermotill.functions.sqltext import geohash_index_sql, geohash_sql, haversine_sql, in_year_sql
from thermotill.operators.enrich import DEFAULT_YEAR, RESTAURANT_COLUMNS, drop_missing_coordinates, filter_year
from thermotill.operators.weather import usable_readings

# The enrichment packs this many rows of a cell into one array and lets a task unpack about this many pairs.
RESTAURANTS_PER_ARRAY = 64
READINGS_PER_ARRAY = 4096
ROWS_PER_TASK = 1_000_000


def geohash_cells(restaurants: DataFrame, precisions: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Every restaurant row tagged with its geohash at each precision, as ``geohash_<p>`` columns."""
    longest = max(precisions)
    tagged = with_geohash(restaurants.select("id", "lat", "lng"), longest, out="__code")
    return tagged.select(
        "id", "lat", "lng", *[F.substring("__code", 1, p).alias(f"geohash_{p}") for p in precisions]
    )


def _packed(rows: DataFrame, keys: Sequence[str], order: str, size: int, columns: Sequence[str], name: str) -> DataFrame:
    """Rows of equal ``keys`` packed into arrays ``name`` of at most ``size`` rows, numbered in ``<name>_part``."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1
    parts = rows.withColumn(f"{name}_part", F.floor(place / size))
    return parts.groupBy(*keys, f"{name}_part").agg(F.collect_list(F.struct(*columns)).alias(name))


def geohash_enrichment(restaurants: DataFrame, weather: DataFrame, precision: int = 4) -> DataFrame:
    """Left-join restaurants with coordinates to every reading of the same geohash cell.

    Rows with a null coordinate are dropped on both sides.  A restaurant row
    with no reading in its cell gets one row with null weather columns.

    A busy cell makes far more rows than it takes in, so both sides are packed
    into arrays before they meet.  The packed pairs are dealt out by country, city
    and cell, in as many tasks as the counted rows need, and are unpacked only there:
    the rows can be written by country and city without moving them again, and
    a city with many cells is shared between tasks.
    """
    pairs = geohash_density(restaurants, weather, precision).agg(F.sum("join_rows")).first()[0] or 0
    tasks = max(weather.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / ROWS_PER_TASK))
    r = with_geohash(drop_missing_coordinates(restaurants.select(*RESTAURANT_COLUMNS)), precision)
    w = with_geohash(drop_missing_coordinates(weather.select("lat", "lng", "avg_tmpr_c", "wthr_date")), precision)
    place = ("country", "city", "geohash")
    own = [c for c in RESTAURANT_COLUMNS if c not in place]
    r = _packed(r, place, "id", RESTAURANTS_PER_ARRAY, own, "outlets")
    w = _packed(w, ["geohash"], "wthr_date", READINGS_PER_ARRAY, ["avg_tmpr_c", "wthr_date"], "readings")
    met = r.join(w, "geohash", "left").repartition(tasks, *place, "outlets_part", "readings_part")
    outlets = met.select(*place, "readings", F.explode("outlets").alias("outlet"))
    rows = outlets.select(*place, "outlet", F.explode_outer("readings").alias("reading"))
    columns = [F.col(c) if c in place else F.col(f"outlet.{c}") for c in RESTAURANT_COLUMNS]
    return rows.select(*columns, "geohash", "reading.avg_tmpr_c", "reading.wthr_date")


def geohash_density(restaurants: DataFrame, weather: DataFrame, precision: int = 4) -> DataFrame:
    """Per geohash cell: restaurant rows, distinct restaurants, reading rows and enrichment rows.

    ``join_rows`` is what :func:`geohash_enrichment` produces in the cell:
    restaurant rows times reading rows, or the restaurant rows when the cell
    has no reading.  Both sides are counted before they meet, so no pair is
    ever formed.
    """
    r = with_geohash(drop_missing_coordinates(restaurants.select("id", "lat", "lng")), precision)
    w = with_geohash(drop_missing_coordinates(weather.select("lat", "lng")), precision)
    r_counts = r.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("restaurant_rows"), F.count_distinct("id").alias("restaurants")
    )
    w_counts = w.groupBy("geohash").agg(F.count(F.lit(1)).alias("reading_rows"))
    both = r_counts.join(w_counts, "geohash", "full_outer")
    rr = F.coalesce(F.col("restaurant_rows"), F.lit(0)).cast("bigint")
    wr = F.coalesce(F.col("reading_rows"), F.lit(0)).cast("bigint")
    return both.select(
        "geohash",
        rr.alias("restaurant_rows"),
        F.coalesce(F.col("restaurants"), F.lit(0)).cast("bigint").alias("restaurants"),
        wr.alias("reading_rows"),
        F.when(wr == 0, rr).otherwise(rr * wr).alias("join_rows"),
    )


def geohash_precision_tradeoff(restaurants: DataFrame, weather: DataFrame, precisions: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """Coverage, pair counts and pair distances of geohash matching at several precisions.

    Rows are first collapsed to distinct locations with their multiplicity, so
    pairs are formed between restaurant sites and station sites of one cell,
    never between individual daily readings; counts are weighted back.  The
    longest code is computed once and shorter ones are its prefixes.
    """
    longest = max(precisions)

    def tagged(df: DataFrame, weight: str) -> DataFrame:
        located = drop_missing_coordinates(df.select("lat", "lng")).groupBy("lat", "lng").agg(
            F.count(F.lit(1)).alias(weight)
        )
        located = with_geohash(located, longest, out="code")
        levels = F.array(
            *[F.struct(F.lit(p).alias("precision"), F.substring("code", 1, p).alias("geohash")) for p in precisions]
        )
        return located.select("lat", "lng", weight, F.explode(levels).alias("t")).select(
            "lat", "lng", weight, "t.precision", "t.geohash"
        )

    r = tagged(restaurants, "r_rows")
    w = tagged(weather, "w_rows").withColumnsRenamed({"lat": "w_lat", "lng": "w_lng"})
    keys = ["precision", "geohash"]
    pairs = (
        r.join(w, keys, "inner")
        .withColumn("d", haversine_km("lat", "lng", "w_lat", "w_lng"))
        .withColumn("weight", F.col("r_rows") * F.col("w_rows"))
        .groupBy("precision")
        .agg(
            F.sum("weight").alias("pairs"),
            F.sum(F.col("weight") * F.col("d")).alias("weighted_d"),
            F.max("d").alias("max_distance_km"),
        )
    )
    cells = w.select(*keys).distinct()
    matched = r.join(cells, keys, "left_semi").groupBy("precision").agg(F.sum("r_rows").alias("matched_rows"))
    totals = r.groupBy("precision").agg(F.sum("r_rows").alias("restaurant_rows"))
    spark = restaurants.sparkSession
    levels = spark.createDataFrame([(p,) for p in precisions], "precision int")
    parts = (
        levels.unionByName(totals, allowMissingColumns=True)
        .unionByName(matched, allowMissingColumns=True)
        .unionByName(pairs, allowMissingColumns=True)
    )
    summary = parts.groupBy("precision").agg(
        F.sum("restaurant_rows").alias("restaurant_rows"),
        F.sum("matched_rows").alias("matched_rows"),
        F.sum("pairs").alias("pairs"),
        F.sum("weighted_d").alias("weighted_d"),
        F.max("max_distance_km").alias("max_distance_km"),
    )
    return summary.select(
        F.col("precision").cast("int").alias("precision"),
        F.coalesce(F.col("restaurant_rows"), F.lit(0)).cast("bigint").alias("restaurant_rows"),
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"),
        F.try_divide(F.col("weighted_d"), F.col("pairs")).alias("mean_distance_km"),
        "max_distance_km",
    )


def geohash_neighbor_enrichment(restaurants: DataFrame, weather: DataFrame, precision: int = 4) -> DataFrame:
    """Daily temperature per restaurant location from its geohash cell and the eight around it.

    Readings are reduced to one row per cell and day (count and sum) before
    they meet the restaurants; each restaurant location is expanded to its
    nine cells with ``explode`` rather than a join.  Longitude indexes wrap at
    +-180 degrees; latitude indexes do not.
    """
    lng_bits, lat_bits = geohash_bits(precision)
    lng_cells, lat_cells = 1 << lng_bits, 1 << lat_bits
    locs = drop_missing_coordinates(restaurants.select("id", "lat", "lng")).distinct()
    lng_idx, lat_idx = geohash_indexes("lat", "lng", precision)
    # Readings are located before the indexes are taken, so null coordinates never reach them.
    offsets = F.array(
        *[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    )
    expanded = (
        locs.select("id", "lat", "lng", lng_idx.alias("li"), lat_idx.alias("ti"), F.explode(offsets).alias("o"))
        .select(
            "id",
            "lat",
            "lng",
            F.pmod(F.col("li") + F.col("o.dx"), F.lit(lng_cells)).alias("cell_lng"),
            (F.col("ti") + F.col("o.dy")).alias("cell_lat"),
        )
        .where((F.col("cell_lat") >= 0) & (F.col("cell_lat") < lat_cells))
    )
    w = usable_readings(weather)
    w_lng, w_lat = geohash_indexes("lat", "lng", precision)
    per_cell_day = w.groupBy(w_lng.alias("cell_lng"), w_lat.alias("cell_lat"), "wthr_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("avg_tmpr_c").alias("s")
    )
    joined = expanded.join(per_cell_day, ["cell_lng", "cell_lat"], "inner")
    return joined.groupBy("id", "lat", "lng", "wthr_date").agg(
        F.sum("n").cast("bigint").alias("n_readings"), (F.sum("s") / F.sum("n")).alias("avg_tmpr_c")
    )


def shareable_demand_map(
    receipts: DataFrame, year: int = DEFAULT_YEAR, precision: int = 5, min_restaurants: int = 5
) -> DataFrame:
    """Receipts and revenue of ``year`` per geohash cell, where every cell covers at least ``min_restaurants``.

    Cells with fewer pass their receipts to the cell one character shorter, up to a single
    character; what is still too few then is withheld.  Receipts are summed per cell and
    restaurant first, and a cell that passes its rows on has fewer than ``min_restaurants`` of them.
    """
    r = drop_missing_coordinates(filter_year(receipts, "date_time", year).select("id", "lat", "lng", "total_cost", "date_time"))
    lng_idx, lat_idx = geohash_indexes("lat", "lng", precision)
    cost = F.when(~F.isnan("total_cost"), F.col("total_cost"))
    rows = r.groupBy(lng_idx.alias("li"), lat_idx.alias("ti"), "id").agg(F.count(F.lit(1)).alias("receipts"), F.sum(cost).alias("revenue"))
    rows = rows.select(geohash_from_indexes("li", "ti", precision).alias("geohash"), "id", "receipts", "revenue", F.lit(True).alias("small"))
    for length in range(precision, 0, -1):
        if length < precision:
            cell = F.when(F.col("small"), F.substring("geohash", 1, length)).otherwise(F.col("geohash"))
            rows = rows.groupBy(cell.alias("geohash"), "id", "small").agg(
                F.sum("receipts").alias("receipts"), F.sum("revenue").alias("revenue")
            )
        restaurants = F.count(F.lit(1)).over(Window.partitionBy("geohash", "small"))
        rows = rows.withColumn("small", F.col("small") & (restaurants < min_restaurants))
    return rows.where(~F.col("small")).groupBy("geohash").agg(
        F.count(F.lit(1)).alias("restaurants"), F.sum("receipts").alias("receipts"), F.sum("revenue").alias("revenue")
    )


def _geohash_enrichment_sql(precision: int = 4) -> str:
    gr = geohash_sql("r.lat", "r.lng", precision, "duckdb")
    gw = geohash_sql("w.lat", "w.lng", precision, "duckdb")
    return f"""
WITH r AS (SELECT *, {gr} AS geohash FROM restaurants r WHERE lat IS NOT NULL AND lng IS NOT NULL),
     w AS (SELECT avg_tmpr_c, wthr_date, {gw} AS geohash FROM weather w WHERE lat IS NOT NULL AND lng IS NOT NULL)
SELECT r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city, r.lat, r.lng,
       r.geohash, w.avg_tmpr_c, w.wthr_date
FROM r LEFT JOIN w ON r.geohash = w.geohash
"""


# Reference SQL (DuckDB) for geohash_enrichment over views ``restaurants`` and ``weather``.
GEOHASH_ENRICHMENT_SQL = _geohash_enrichment_sql()

# Reference SQL (DuckDB) for geohash_cells over view ``restaurants``.
GEOHASH_CELLS_SQL = f"""
SELECT id, lat, lng, {geohash_sql('lat', 'lng', 3, 'duckdb')} AS geohash_3,
       {geohash_sql('lat', 'lng', 4, 'duckdb')} AS geohash_4,
       {geohash_sql('lat', 'lng', 5, 'duckdb')} AS geohash_5
FROM restaurants
"""

_GR = geohash_sql("lat", "lng", 4, "duckdb")

# Reference SQL (DuckDB) for geohash_density.
GEOHASH_DENSITY_SQL = f"""
WITH r AS (SELECT {_GR} AS geohash, count(*) AS restaurant_rows, count(DISTINCT id) AS restaurants
           FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1),
     w AS (SELECT {_GR} AS geohash, count(*) AS reading_rows
           FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1)
SELECT coalesce(r.geohash, w.geohash) AS geohash,
       coalesce(restaurant_rows, 0) AS restaurant_rows, coalesce(restaurants, 0) AS restaurants,
       coalesce(reading_rows, 0) AS reading_rows,
       CASE WHEN coalesce(reading_rows, 0) = 0 THEN coalesce(restaurant_rows, 0)
            ELSE coalesce(restaurant_rows, 0) * reading_rows END AS join_rows
FROM r FULL OUTER JOIN w ON r.geohash = w.geohash
"""


def _tradeoff_sql(precisions: Sequence[int] = (3, 4, 5)) -> str:
    parts = []
    for p in precisions:
        gr = geohash_sql("lat", "lng", p, "duckdb")
        d = haversine_sql("r.lat", "r.lng", "w.lat", "w.lng")
        parts.append(f"""
SELECT {p} AS precision,
       (SELECT count(*) FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL) AS restaurant_rows,
       (SELECT count(*) FROM (SELECT {gr} AS g FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL) r
         WHERE r.g IN (SELECT {gr} FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL)) AS matched_rows,
       count(*) AS pairs, avg({d}) AS mean_distance_km, max({d}) AS max_distance_km
FROM (SELECT lat, lng, {gr} AS g FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL) r
JOIN (SELECT lat, lng, {gr} AS g FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL) w ON r.g = w.g""")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for geohash_precision_tradeoff (forms every pair; for small tables only).
GEOHASH_PRECISION_TRADEOFF_SQL = _tradeoff_sql()


def _neighbor_sql(precision: int = 4) -> str:
    lng_bits, lat_bits = geohash_bits(precision)
    li_r, ti_r = geohash_index_sql("lat", "lng", precision)
    return f"""
WITH locs AS (SELECT DISTINCT id, lat, lng FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL),
     rl AS (SELECT id, lat, lng, {li_r} AS li, {ti_r} AS ti FROM locs),
     w AS (SELECT DISTINCT * FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL
                                           AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)),
     wl AS (SELECT {li_r} AS li, {ti_r} AS ti, wthr_date, avg_tmpr_c FROM w)
SELECT rl.id, rl.lat, rl.lng, wl.wthr_date, count(*) AS n_readings, avg(wl.avg_tmpr_c) AS avg_tmpr_c
FROM rl JOIN wl
  ON (abs(rl.li - wl.li) <= 1 OR abs(rl.li - wl.li) = {(1 << lng_bits) - 1}) AND abs(rl.ti - wl.ti) <= 1
GROUP BY rl.id, rl.lat, rl.lng, wl.wthr_date
"""


# Reference SQL (DuckDB) for geohash_neighbor_enrichment.
GEOHASH_NEIGHBOR_ENRICHMENT_SQL = _neighbor_sql()


def _demand_map_sql(precision: int = 5, min_restaurants: int = 5) -> str:
    steps = [
        f"""r{precision} AS (SELECT id, total_cost, {geohash_sql('lat', 'lng', precision, 'duckdb')} AS g FROM receipts
        WHERE lat IS NOT NULL AND lng IS NOT NULL AND {in_year_sql('date_time', DEFAULT_YEAR)})"""
    ]
    for n in range(precision, 0, -1):
        steps.append(f"p{n} AS (SELECT g FROM r{n} GROUP BY g HAVING count(DISTINCT id) >= {min_restaurants})")
        steps.append(f"r{n - 1} AS (SELECT id, total_cost, g[:{n - 1}] AS g FROM r{n} WHERE g NOT IN (SELECT g FROM p{n}))")
    published = " UNION ALL ".join(f"SELECT * FROM r{n} WHERE g IN (SELECT g FROM p{n})" for n in range(1, precision + 1))
    return f"""
WITH {", ".join(steps)}
SELECT g AS geohash, count(DISTINCT id) AS restaurants, count(*) AS receipts,
       sum(total_cost) FILTER (NOT isnan(total_cost)) AS revenue
FROM ({published}) GROUP BY g
"""


# Reference SQL (DuckDB) for shareable_demand_map over view ``receipts``.
SHAREABLE_DEMAND_MAP_SQL = _demand_map_sql()

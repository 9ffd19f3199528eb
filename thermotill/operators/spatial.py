"""Distance-based matching: radius joins, nearest neighbours and location clusters.

Spark has no spatial join, so a radius join is a grid equi-join: both sides
are bucketed into cells at least as tall as the radius, each left point is
expanded to the cells its radius can reach, and only pairs in shared cells
are measured.  The longitude reach widens with latitude and is derived from
the haversine bound, so the join is exact everywhere, the poles included;
pairs are only ever formed between neighbouring cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.geo import EARTH_RADIUS_KM, haversine_km
from thermotill.functions.sqltext import haversine_sql
from thermotill.operators.enrich import DEFAULT_YEAR, filter_year
from thermotill.operators.weather import usable_readings

KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0
# Search radii of the nearest-station rounds; farther stations are found by narrowing cells.
NEAREST_RADII_KM = (25.0, 100.0, 400.0)
# Widths of those cells, in quarter degrees: 20, 4, 1 and 0.25 degrees.
NARROWING_CELLS = (80, 16, 4, 1)


def _grid(radius_km: float) -> tuple[float, int, int]:
    cell = min(180.0, max(radius_km / KM_PER_DEGREE * 1.000001, 1e-6))
    return cell, math.ceil(180.0 / cell) + 1, math.ceil(360.0 / cell)


def _lat_cell(lat: Column, cell: float) -> Column:
    return F.floor((lat + F.lit(90.0)) / F.lit(cell))


def _lng_cell(lng: Column, cell: float, lng_cells: int) -> Column:
    return F.pmod(F.floor((lng + F.lit(180.0)) / F.lit(cell)), F.lit(lng_cells))


def _lng_reach(lat: Column, radius_km: float, cell: float, lng_cells: int) -> Column:
    """Number of longitude cells on each side that a radius around ``lat`` can reach.

    From the haversine formula, a point within ``r`` satisfies
    ``sin(dlng/2) <= sin(r/2R) / cos(lat_max)``, where ``lat_max`` is the
    largest absolute latitude within ``r``.
    """
    lat_max = F.least(F.abs(lat) + F.lit(radius_km / KM_PER_DEGREE), F.lit(90.0))
    ratio = F.lit(math.sin(radius_km / (2.0 * EARTH_RADIUS_KM))) / F.cos(F.radians(lat_max))
    dlng = F.when(ratio >= 1.0, F.lit(360.0)).otherwise(F.degrees(F.asin(ratio)) * 2.0)
    return F.least(F.ceil(dlng / F.lit(cell)), F.lit(lng_cells))


def within_distance(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    left_coords: tuple[str, str] = ("lat", "lng"),
    right_coords: tuple[str, str] = ("r_lat", "r_lng"),
    distance: str = "distance_km",
) -> DataFrame:
    """All pairs of a left and a right row within ``radius_km`` of each other (and equal on ``keys``).

    Rows with a null or NaN coordinate never pair.  Returns the columns of
    both sides plus ``distance``; the sides' column names must not clash
    except for ``keys``.
    """
    cell, _, lng_cells = _grid(radius_km)
    llat, llng = (F.col(c) for c in left_coords)
    rlat, rlng = (F.col(c) for c in right_coords)
    ok_left = llat.isNotNull() & llng.isNotNull() & ~F.isnan(llat) & ~F.isnan(llng)
    ok_right = rlat.isNotNull() & rlng.isNotNull() & ~F.isnan(rlat) & ~F.isnan(rlng)

    reach = _lng_reach(llat, radius_km, cell, lng_cells)
    base_lng = _lng_cell(llng, cell, lng_cells)
    everywhere = F.lit(2) * reach + 1 >= lng_cells
    first = F.when(everywhere, F.lit(0)).otherwise(base_lng - reach)
    last = F.when(everywhere, F.lit(lng_cells - 1)).otherwise(base_lng + reach)
    base_lat = _lat_cell(llat, cell)
    expanded = (
        left.where(ok_left)
        .select("*", F.explode(F.array(base_lat - 1, base_lat, base_lat + 1)).alias("__lat_cell"))
        .select("*", F.explode(F.sequence(first.cast("bigint"), last.cast("bigint"))).alias("__lng_step"))
        .withColumn("__lng_cell", F.pmod(F.col("__lng_step"), F.lit(lng_cells)))
        .drop("__lng_step")
    )
    bucketed = right.where(ok_right).withColumns(
        {"__lat_cell": _lat_cell(rlat, cell), "__lng_cell": _lng_cell(rlng, cell, lng_cells)}
    )
    pairs = expanded.join(bucketed, [*keys, "__lat_cell", "__lng_cell"], "inner").drop("__lat_cell", "__lng_cell")
    pairs = pairs.withColumn(distance, haversine_km(llat, llng, rlat, rlng))
    return pairs.where(F.col(distance) <= F.lit(radius_km))


def _nearest(pairs: DataFrame, keys: Sequence[str], right_coords: tuple[str, str], extra: Sequence[str] = ()) -> DataFrame:
    """The closest right row per left key; ties to the smaller right latitude, then longitude."""
    best = F.min(F.struct(F.col("distance_km"), *[F.col(c) for c in right_coords], *[F.col(c) for c in extra]))
    return pairs.groupBy(*keys).agg(best.alias("__best")).select(
        *keys,
        *[F.col(f"__best.{c}").alias(c) for c in right_coords],
        F.col("__best.distance_km").alias("distance_km"),
        *[F.col(f"__best.{c}").alias(c) for c in extra],
    )


def _narrowing_cell(lat: str, lng: str, width: int) -> Column:
    """The cell of a point; cells of a smaller width that divides ``width`` lie wholly inside it."""
    quarters = (F.least(F.floor((F.col(lat) + 90.0) * 4), F.lit(719)), F.floor((F.col(lng) + 180.0) * 4))
    return F.struct(*[F.floor(q / width).alias(name) for q, name in zip(quarters, ("row", "col"))])


def _nearest_at_any_distance(locations: DataFrame, stations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The nearest station of each location, however far, without measuring every pair.

    Cells of locations are matched with cells of stations, then both are split
    into smaller ones.  All points of a cell lie within ``reach`` of its centre,
    so a pair of cells whose centres are more than four times that farther apart
    than the closest pair of the same location cell can't hold a nearest station.
    Only points of the cells that remain are measured.
    """
    pairs = None
    for width in NARROWING_CELLS:
        half = math.radians(width / 8.0)
        reach = 2.0 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(2.0) * math.sin(half / 2.0)))
        outer = width if pairs is None else previous
        near = locations.select(
            _narrowing_cell("lat", "lng", outer).alias("near_outer"), _narrowing_cell("lat", "lng", width).alias("near")
        ).distinct()
        far = stations.select(
            _narrowing_cell("station_lat", "station_lng", outer).alias("far_outer"),
            _narrowing_cell("station_lat", "station_lng", width).alias("far"),
        ).distinct()
        if pairs is None:
            # The sphere has only 162 of the widest cells.
            every = far.agg(F.collect_list("far").alias("all"))
            met = near.join(F.broadcast(every)).select("near", F.explode("all").alias("far"))
        else:
            met = pairs.join(near, "near_outer").join(far, "far_outer").select("near", "far")
        centres = [
            (F.col(f"{side}.{part}") + 0.5) * (width / 4.0) - shift
            for side in ("near", "far")
            for part, shift in (("row", 90.0), ("col", 180.0))
        ]
        met = met.withColumn("apart", haversine_km(*centres))
        closest = F.min("apart").over(Window.partitionBy("near"))
        kept = met.withColumn("closest", closest).where(F.col("apart") <= F.col("closest") + 4.0 * reach + 1e-6)
        pairs = kept.select(F.col("near").alias("near_outer"), F.col("far").alias("far_outer")).checkpoint()
        previous = width
    points = locations.withColumn("near_outer", _narrowing_cell("lat", "lng", previous)).join(pairs, "near_outer")
    points = points.join(
        stations.withColumn("far_outer", _narrowing_cell("station_lat", "station_lng", previous)), "far_outer"
    )
    measured = points.withColumn("distance_km", haversine_km("lat", "lng", "station_lat", "station_lng"))
    return _nearest(measured, keys, ("station_lat", "station_lng"))


def nearest_weather_station(restaurants: DataFrame, weather: DataFrame, radii_km: Sequence[float] = NEAREST_RADII_KM) -> DataFrame:
    """For each restaurant location, the nearest station location (any date) and its distance.

    Rounds search growing radii; a location is settled in the first round that
    finds any station, since every station beyond the radius is farther than
    the one found.  Settled locations leave the search, and the unsettled ones
    are checkpointed between rounds.  What has no station within the last radius
    is searched for by narrowing cells.
    """
    locs = restaurants.select("id", "lat", "lng").where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).distinct()
    stations = (
        weather.select(F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"))
        .where(F.col("station_lat").isNotNull() & F.col("station_lng").isNotNull())
        .distinct()
        .checkpoint()
    )
    keys = ("id", "lat", "lng")
    settled = []
    pending = locs
    for radius in radii_km:
        found = _nearest(
            within_distance(pending, stations, radius, right_coords=("station_lat", "station_lng")),
            keys,
            ("station_lat", "station_lng"),
        ).checkpoint()
        settled.append(found)
        pending = pending.join(found.select(*keys), list(keys), "left_anti").checkpoint()
        if pending.isEmpty():
            break
    remote = pending.where(~F.isnan("lat") & ~F.isnan("lng"))
    if not remote.isEmpty():
        heard = stations.where(~F.isnan("station_lat") & ~F.isnan("station_lng"))
        found = _nearest_at_any_distance(remote, heard, keys).checkpoint()
        settled.append(found)
        pending = pending.join(found.select(*keys), list(keys), "left_anti")
    # A location with a NaN coordinate is equally far (NaN) from every station: the tie rule decides.
    first = stations.agg(F.min(F.struct("station_lat", "station_lng"))).scalar()
    settled.append(
        pending.select(
            *keys,
            first["station_lat"].alias("station_lat"),
            first["station_lng"].alias("station_lng"),
            F.lit(float("nan")).alias("distance_km"),
        ).where(F.col("station_lat").isNotNull())
    )
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("id", "lat", "lng", "station_lat", "station_lng", "distance_km")


def station_days(weather: DataFrame, year: int | None = None) -> DataFrame:
    """One row per station location and day with the mean of its usable readings."""
    w = usable_readings(weather)
    if year is not None:
        w = filter_year(w, "wthr_date", year)
    return w.groupBy("lat", "lng", "wthr_date").agg(F.avg("avg_tmpr_c").alias("avg_tmpr_c"))


def receipts_nearest_reading(receipts: DataFrame, weather: DataFrame, radius_km: float = 25.0, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each receipt of ``year`` with the nearest same-day station within ``radius_km`` and its temperature.

    Places do not move, so the radius search runs once on distinct receipt
    locations against distinct station locations, and each location's nearby
    stations are ranked once by distance (ties to smaller latitude, then
    longitude).  A location-day then only needs the best rank among the
    stations reporting that day: an integer minimum that aggregates map-side.
    The winner's distance and temperature are looked up by rank, and receipts
    join back on day and location.
    """
    r = filter_year(receipts.select("receipt_id", "id", "lat", "lng", "date_time"), "date_time", year)
    r = r.withColumn("day", F.to_date("date_time"))
    located = r.select("day", "lat", "lng").where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    stations = station_days(weather, year).select(
        F.col("wthr_date").alias("day"), F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"), "avg_tmpr_c"
    )
    near = within_distance(
        located.select("lat", "lng").distinct(),
        stations.select("station_lat", "station_lng").distinct(),
        radius_km,
        right_coords=("station_lat", "station_lng"),
    )
    by_distance = Window.partitionBy("lat", "lng").orderBy("distance_km", "station_lat", "station_lng")
    ranked = near.withColumn("rank", F.row_number().over(by_distance))
    reporting = stations.select("station_lat", "station_lng", "day")
    candidates = located.distinct().join(ranked.select("lat", "lng", "station_lat", "station_lng", "rank"), ["lat", "lng"])
    candidates = candidates.join(reporting, ["station_lat", "station_lng", "day"])
    best_rank = candidates.groupBy("day", "lat", "lng").agg(F.min("rank").alias("rank"))
    best = best_rank.join(ranked, ["lat", "lng", "rank"]).join(stations, ["station_lat", "station_lng", "day"])
    j = r.join(best.select("day", "lat", "lng", "station_lat", "station_lng", "distance_km", "avg_tmpr_c"), ["day", "lat", "lng"], "left")
    return j.select("receipt_id", "id", "day", "station_lat", "station_lng", "distance_km", "avg_tmpr_c")


def _restaurant_sites(restaurants: DataFrame) -> DataFrame:
    return restaurants.select("id", "lat", "lng").where(F.col("lat").isNotNull() & F.col("lng").isNotNull()).distinct()


def _close_id_pairs(restaurants: DataFrame, radius_km: float) -> DataFrame:
    a = _restaurant_sites(restaurants)
    b = a.select(F.col("id").alias("id_b"), F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"))
    pairs = within_distance(a, b, radius_km)
    return pairs.where(F.col("id") != F.col("id_b")).select(F.col("id").alias("id_a"), "id_b", "distance_km")


def nearby_restaurant_pairs(restaurants: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Pairs of different restaurants with some rows within ``radius_km``; closest distance and shared franchise."""
    close = _close_id_pairs(restaurants, radius_km).where(F.col("id_a") < F.col("id_b"))
    pairs = close.groupBy("id_a", "id_b").agg(F.min("distance_km").alias("distance_km"))
    franchises = restaurants.select("id", "franchise_id").where(F.col("franchise_id").isNotNull()).distinct()
    fa = franchises.select(F.col("id").alias("id_a"), "franchise_id")
    fb = franchises.select(F.col("id").alias("id_b"), "franchise_id")
    shared = (
        pairs.select("id_a", "id_b")
        .join(fa, "id_a")
        .join(fb, ["id_b", "franchise_id"])
        .select("id_a", "id_b")
        .distinct()
        .withColumn("same_franchise", F.lit(True))
    )
    return pairs.join(shared, ["id_a", "id_b"], "left").select(
        "id_a", "id_b", "distance_km", F.coalesce("same_franchise", F.lit(False)).alias("same_franchise")
    )


def _site_links(restaurants: DataFrame, link_km: float) -> DataFrame:
    """Links, both ways round, that join restaurants into the same groups as all close pairs would.

    The smallest id of each location stands for it: other ids there link to it,
    and only distinct locations are measured against each other.
    """
    sites = _restaurant_sites(restaurants)
    places = sites.groupBy("lat", "lng").agg(F.min("id").alias("first")).where(~F.isnan("lat") & ~F.isnan("lng"))
    others = places.select(F.col("first").alias("dst"), F.col("lat").alias("r_lat"), F.col("lng").alias("r_lng"))
    between = within_distance(places, others, link_km).select(F.col("first").alias("src"), "dst")
    at_place = sites.join(places, ["lat", "lng"]).select(F.col("id").alias("src"), F.col("first").alias("dst"))
    links = between.unionByName(at_place).where("src != dst")
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def component_labels(links: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """The smallest id of its connected component for every vertex that is not the smallest itself.

    ``links`` have ``high`` and ``low``, the higher and the lower id; the result has
    ``id`` and ``label``.  In a round each vertex first hands its higher neighbours on
    to the lowest id it is linked with, then links its lower neighbours to the lowest
    of them.  Both keep components whole and add no links, and each moves the links
    once.  When no link changes, each component is a star around its smallest id.
    Every round is checkpointed so lineage stays short and a lost executor costs one round.
    """
    ends = [F.struct(F.col(at).alias("at"), F.col(other).alias("other")) for at, other in (("high", "low"), ("low", "high"))]
    lowest = F.least("at", F.min("other").over(Window.partitionBy("at")))
    by_high = Window.partitionBy("high")
    before = F.lag("low").over(by_high.orderBy("low"))
    first, last = F.min("low").over(by_high), F.max("low").over(by_high)
    for _ in range(max_rounds):
        handed = links.select(F.inline(F.array(*ends))).withColumn("lowest", lowest).where("other > at")
        handed = handed.select(
            F.col("other").alias("high"), F.col("lowest").alias("low"), (F.col("lowest") < F.col("at")).alias("moved")
        )
        changed = F.max("moved").over(by_high) | (first < last)
        met = handed.select("high", "low", before.alias("before"), first.alias("first"), changed.alias("changed"))
        # A vertex keeps its lowest link; every other lower neighbour is linked to the lowest once.
        kept = met.where("before IS NULL OR before < low")
        high = F.when(F.col("before").isNull(), F.col("high")).otherwise(F.col("low"))
        links = kept.select(high.alias("high"), F.col("first").alias("low"), "changed").checkpoint()
        if links.where("changed").isEmpty():
            return links.select(F.col("high").alias("id"), F.col("low").alias("label"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10000) -> DataFrame:
    """Label each vertex ``id`` with the smallest id of its connected component.

    ``edges`` have ``src`` and ``dst``, with both directions present.
    """
    links = edges.where("src > dst").select(F.col("src").alias("high"), F.col("dst").alias("low"))
    labels = component_labels(links, max_rounds)
    return vertices.select("id").join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def restaurant_site_clusters(restaurants: DataFrame, link_km: float = 0.2) -> DataFrame:
    """Sites: connected components of restaurants linked when some rows lie within ``link_km``."""
    ids = _restaurant_sites(restaurants).select("id").distinct()
    labels = connected_components(ids, _site_links(restaurants, link_km))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("site_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("site_id"), "site_size")


def restaurant_location_clusters(restaurants: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """k regional groups of restaurant locations by k-means on the unit sphere.

    Locations become 3-D unit vectors so that clusters do not tear at the
    antimeridian; Spark ML's distributed k-means refines the centroids.
    Returns each distinct location with its ``cluster``, the cluster centre
    and the great-circle distance to it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    locs = _restaurant_sites(restaurants).where(~F.isnan("lat") & ~F.isnan("lng"))
    phi, lam = F.radians("lat"), F.radians("lng")
    xyz = locs.withColumns({"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)})
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centres = restaurants.sparkSession.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())], "cluster int, cx double, cy double, cz double"
    )
    centres = centres.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lng"),
    )
    out = assigned.select("id", "lat", "lng", F.col("cluster").cast("int").alias("cluster")).join(
        F.broadcast(centres), "cluster"
    )
    return out.select(
        "id", "lat", "lng", "cluster", "center_lat", "center_lng",
        haversine_km("lat", "lng", "center_lat", "center_lng").alias("distance_km"),
    )


_H = haversine_sql("r.lat", "r.lng", "s.lat", "s.lng")

# Reference SQL (DuckDB) for nearest_weather_station (measures every pair; for small tables only).
NEAREST_WEATHER_STATION_SQL = f"""
WITH r AS (SELECT DISTINCT id, lat, lng FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL),
     s AS (SELECT DISTINCT lat, lng FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL),
     d AS (SELECT r.id, r.lat, r.lng, s.lat AS station_lat, s.lng AS station_lng, {_H} AS distance_km,
                  row_number() OVER (PARTITION BY r.id, r.lat, r.lng ORDER BY {_H}, s.lat, s.lng) AS k
           FROM r, s)
SELECT id, lat, lng, station_lat, station_lng, distance_km FROM d WHERE k = 1
"""

# Reference SQL (DuckDB) for receipts_nearest_reading.
RECEIPTS_NEAREST_READING_SQL = f"""
WITH r AS (SELECT receipt_id, id, CAST(date_time AS DATE) AS day, lat, lng FROM receipts
           WHERE date_time >= TIMESTAMP '{DEFAULT_YEAR}-01-01' AND date_time < TIMESTAMP '{DEFAULT_YEAR + 1}-01-01'),
     l AS (SELECT DISTINCT day, lat, lng FROM r WHERE lat IS NOT NULL AND lng IS NOT NULL),
     s AS (SELECT lat, lng, wthr_date, avg(avg_tmpr_c) AS avg_tmpr_c
           FROM (SELECT DISTINCT * FROM weather WHERE lat IS NOT NULL AND lng IS NOT NULL AND wthr_date IS NOT NULL
                 AND avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c)) GROUP BY 1, 2, 3),
     d AS (SELECT l.day, l.lat, l.lng, s.lat AS station_lat, s.lng AS station_lng,
                  {haversine_sql('l.lat', 'l.lng', 's.lat', 's.lng')} AS distance_km, s.avg_tmpr_c
           FROM l JOIN s ON s.wthr_date = l.day),
     b AS (SELECT *, row_number() OVER (PARTITION BY day, lat, lng ORDER BY distance_km, station_lat, station_lng) AS k
           FROM d WHERE distance_km <= 25)
SELECT r.receipt_id, r.id, r.day, b.station_lat, b.station_lng, b.distance_km, b.avg_tmpr_c
FROM r LEFT JOIN b ON b.k = 1 AND b.day = r.day AND b.lat = r.lat AND b.lng = r.lng
"""

_SITES = "(SELECT DISTINCT id, lat, lng FROM restaurants WHERE lat IS NOT NULL AND lng IS NOT NULL)"

# Reference SQL (DuckDB) for nearby_restaurant_pairs.
NEARBY_RESTAURANT_PAIRS_SQL = f"""
WITH p AS (SELECT r.id AS id_a, s.id AS id_b, min({_H}) AS distance_km
           FROM {_SITES} r JOIN {_SITES} s ON r.id < s.id WHERE {_H} <= 0.5 GROUP BY 1, 2)
SELECT id_a, id_b, distance_km,
       EXISTS (SELECT 1 FROM restaurants a JOIN restaurants b ON a.franchise_id = b.franchise_id
               WHERE a.id = p.id_a AND b.id = p.id_b) AS same_franchise
FROM p
"""

# Reference SQL (DuckDB) for restaurant_site_clusters (recursive closure; for small tables only).
RESTAURANT_SITE_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT r.id AS src, s.id AS dst FROM {_SITES} r JOIN {_SITES} s ON r.id <> s.id
                     WHERE {_H} <= 0.2),
     reach(id, other) AS (SELECT id, id FROM {_SITES}
                          UNION SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.other),
     site AS (SELECT id, min(other) AS site_id FROM reach GROUP BY id)
SELECT id, site_id, count(*) OVER (PARTITION BY site_id) AS site_size FROM site
"""

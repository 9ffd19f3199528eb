"""The grid radius join against all-pairs brute force, poles and antimeridian included."""

import math
import random

from thermotill.functions.geo import EARTH_RADIUS_KM
from thermotill.operators.spatial import nearest_weather_station, restaurant_site_clusters, within_distance


def haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(a, 1.0)))


def test_radius_join_equals_brute_force(spark):
    rng = random.Random(17)
    left, right = [], []
    for i in range(300):
        lat = rng.choice([rng.uniform(-90, 90), rng.uniform(84, 90), rng.uniform(-90, -84)])
        lng = rng.choice([rng.uniform(-180, 180), rng.uniform(178, 180), rng.uniform(-180, -178)])
        left.append((i, lat, lng))
    for j in range(300):
        lat = rng.choice([rng.uniform(-90, 90), rng.uniform(84, 90), rng.uniform(-90, -84)])
        lng = rng.choice([rng.uniform(-180, 180), rng.uniform(178, 180), rng.uniform(-180, -178)])
        right.append((j, lat, lng))
    left.append((999, None, 1.0))
    lf = spark.createDataFrame(left, "i long, lat double, lng double")
    rf = spark.createDataFrame(right, "j long, r_lat double, r_lng double")
    for radius in (25.0, 300.0, 2500.0):
        got = {(r.i, r.j) for r in within_distance(lf, rf, radius).select("i", "j").collect()}
        want = {
            (i, j)
            for i, a, b in left
            if a is not None
            for j, c, d in right
            if haversine(a, b, c, d) <= radius
        }
        borderline = {
            (i, j)
            for i, a, b in left
            if a is not None
            for j, c, d in right
            if abs(haversine(a, b, c, d) - radius) < 1e-6
        }
        assert got ^ want <= borderline, radius


def test_remote_places_find_the_nearest_station(spark):
    rng = random.Random(5)
    stations = [(rng.uniform(-60, 80), rng.uniform(-180, 180)) for _ in range(60)] + [(90.0, 0.0), (10.0, 180.0)]
    stations += [(rng.uniform(47, 49), rng.uniform(7, 9)) for _ in range(60)]
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150)]
    places += [(200, -90.0, 0.0), (201, 90.0, 50.0), (202, 0.0, -180.0), (203, 0.0, 180.0), (204, 48.0, 8.0)]
    found = nearest_weather_station(
        spark.createDataFrame(places, "id long, lat double, lng double"),
        spark.createDataFrame(stations, "lat double, lng double"),
    ).collect()
    assert sorted(r.id for r in found) == sorted(i for i, _, _ in places)
    for r in found:
        least = min(haversine(r.lat, r.lng, *station) for station in stations)
        assert math.isclose(r.distance_km, least, abs_tol=1e-6), r


def test_sites_join_places_through_shared_restaurants(spark):
    rows = [(5, 1.0, 1.0), (3, 1.0, 1.0), (9, 1.001, 1.0), (9, 50.0, 1.0), (2, 50.001, 1.0), (4, 70.0, 1.0), (7, None, 1.0)]
    rows += [(6, math.nan, 1.0), (8, math.nan, 1.0)]
    found = restaurant_site_clusters(spark.createDataFrame(rows, "id long, lat double, lng double")).collect()
    groups = {r.id: (r.site_id, r.site_size) for r in found}
    assert groups == {2: (2, 4), 3: (2, 4), 5: (2, 4), 9: (2, 4), 4: (4, 1), 6: (6, 1), 8: (8, 1)}

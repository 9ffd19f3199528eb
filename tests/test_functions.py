import math
import random

import pytest
from pyspark.sql import functions as F

from thermotill.functions import geohash, haversine_km, items_count, most_popular, order_size, real_total_cost, snap
from thermotill.functions.geo import GEOHASH_ALPHABET, with_geohash
from thermotill.functions.sql import register_sql_functions

NAN = float("nan")


def java_round_2(v):
    """Math.round(v * 100) / 100.0 written out in Python, the rule snap follows."""
    if v is None:
        return None
    if math.isnan(v):
        return 0.0
    x = v * 100.0
    return (math.floor(x) + (1 if x - math.floor(x) >= 0.5 else 0)) / 100.0


def bisect_geohash(lat, lng, precision):
    """Plain bisection geohash, the definition the column expression must match."""
    if lat is None or lng is None:
        return None
    lat = -90.0 if math.isnan(lat) else lat
    lng = -180.0 if math.isnan(lng) else lng
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    val = [lng, lat]
    bits = []
    for i in range(5 * precision):
        axis = i % 2
        mid = (lo[axis] + hi[axis]) / 2
        if val[axis] >= mid:
            bits.append(1)
            lo[axis] = mid
        else:
            bits.append(0)
            hi[axis] = mid
    return "".join(
        GEOHASH_ALPHABET[int("".join(map(str, bits[5 * c : 5 * c + 5])), 2)] for c in range(precision)
    )


def test_snap_cases(spark):
    values = [0.125, -0.125, -87.625, 1.005, -0.004, 0.004999999999999999, NAN, None]
    expected = [0.13, -0.12, -87.62, 1.0, 0.0, 0.0, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(snap("v")).collect()]
    assert got == expected


def test_snap_matches_rule_on_random_values(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-180, 180), 3) for _ in range(2000)] + [rng.uniform(-1, 1) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(snap("v")).collect()]
    assert got == [java_round_2(v) for v in values]


def test_snap_rejects_negative_places():
    with pytest.raises(ValueError):
        snap("v", -1)


GEOHASH_CASES = [
    (57.64911, 10.40744, "u4pr", "u4pruydqqvj"),
    (42.6, -5.6, "ezs4", "ezs42e44yx9"),
    (0.0, 0.0, "s000", "s0000000000"),
    (-1e-20, -1e-20, "7zzz", "7zzzzzzzzzz"),
    (90.0, 180.0, "zzzz", "zzzzzzzzzzz"),
    (-90.0, -180.0, "0000", "00000000000"),
    (91.0, 181.0, "zzzz", "zzzzzzzzzzz"),
    (NAN, NAN, "0000", "00000000000"),
    (None, 0.0, None, None),
]


def test_geohash_cases(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in GEOHASH_CASES], "lat double, lng double")
    got = df.select(geohash("lat", "lng", 4).alias("p4"), geohash("lat", "lng", 11).alias("p11")).collect()
    assert [(r.p4, r.p11) for r in got] == [(c, d) for _, _, c, d in GEOHASH_CASES]
    staged = with_geohash(df, 4).select("geohash").collect()
    assert [r[0] for r in staged] == [c for _, _, c, _ in GEOHASH_CASES]


def test_geohash_matches_bisection(spark):
    rng = random.Random(11)
    pts = [(rng.uniform(-95, 95), rng.uniform(-185, 185)) for _ in range(1500)]
    pts += [(k * 90.0 / 16, j * 180.0 / 32) for k in range(-16, 17) for j in range(-32, 33, 4)]
    df = spark.createDataFrame(pts, "lat double, lng double")
    for p in (1, 4, 5, 12):
        got = [r[0] for r in with_geohash(df, p).select("geohash").collect()]
        assert got == [bisect_geohash(a, b, p) for a, b in pts], p


def test_geohash_precision_bounds():
    with pytest.raises(ValueError):
        geohash("lat", "lng", 0)
    with pytest.raises(ValueError):
        geohash("lat", "lng", 13)


def test_order_metrics(spark):
    rows = [(None,), (-1.0,), (0.0,), (10.0,), (10.01,), (30.0,), (30.01,), (100.0,), (100.01,), (NAN,), (1e12,), (-1e12,)]
    df = spark.createDataFrame(rows, "c double").select(items_count("c").alias("n"))
    df = df.select("n", order_size("n").alias("s"))
    got = [(r.n, r.s) for r in df.collect()]
    assert got == [
        (None, "Erroneous"), (0, "Erroneous"), (0, "Erroneous"), (1, "Tiny"), (2, "Small"), (3, "Small"),
        (4, "Medium"), (10, "Medium"), (11, "Large"), (None, "Erroneous"), (None, "Erroneous"), (None, "Erroneous"),
    ]


def test_order_size_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in (None, -1, 0, 1, 2, 3, 4, 10, 11)], "n int")
    assert [r[0] for r in df.select(order_size("n")).collect()] == [
        "Erroneous", "Erroneous", "Erroneous", "Tiny", "Small", "Small", "Medium", "Medium", "Large"
    ]


def test_real_total_cost(spark):
    df = spark.createDataFrame([(100.0, 0.25), (100.0, None), (100.0, 1.5)], "c double, d double")
    assert [r[0] for r in df.select(real_total_cost("c", "d")).collect()] == [75.0, None, -50.0]


def test_most_popular_ties(spark):
    rows = [(0, 0, 0, 0), (1, 2, 2, 1), (0, 0, 3, 3), (1, 1, 1, 2), (None, 1, 1, 1)]
    df = spark.createDataFrame(rows, "t long, s long, m long, l long")
    assert [r[0] for r in df.select(most_popular("t", "s", "m", "l")).collect()] == [
        "Tiny", "Small", "Medium", "Large", None
    ]


def test_haversine(spark):
    df = spark.createDataFrame([(48.8566, 2.3522, 51.5074, -0.1278)], "a double, b double, c double, d double")
    d = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert abs(d - 343.56) < 0.5


def test_sql_functions_equal_column_functions(spark):
    register_sql_functions(spark)
    rng = random.Random(5)
    rows = [(rng.uniform(-91, 91), rng.uniform(-181, 181), rng.randint(-3, 15)) for _ in range(500)]
    rows += [(None, 1.0, None), (NAN, NAN, 0), (-87.625, 1.005, 1)]
    df = spark.createDataFrame(rows, "lat double, lng double, n int")
    df.createOrReplaceTempView("sql_fn_cases")
    via_sql = spark.sql(
        "SELECT roundCoordinate(lat) AS a, roundCoordinate(lng) AS b, calculateOrderSize(n) AS s, "
        "geohashUDF(lat, lng) AS g FROM sql_fn_cases"
    ).collect()
    via_df = df.select(
        snap("lat").alias("a"), snap("lng").alias("b"), order_size("n").alias("s"), geohash("lat", "lng", 4).alias("g")
    ).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_df]


def test_sql_functions_run_without_python(spark):
    register_sql_functions(spark)
    plan = spark.sql("SELECT geohashUDF(1.0D, 2.0D), roundCoordinate(3.0D), calculateOrderSize(2)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert F is not None

"""Property tests: generated coordinates checked against plain Python definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermotill.functions import snap
from thermotill.functions.geo import with_geohash
from tests.test_functions import bisect_geohash, java_round_2

coords = st.floats(min_value=-200.0, max_value=200.0) | st.just(float("nan")) | st.sampled_from([0.0, -0.0, 90.0, -90.0, 180.0, -180.0, 1.005, -87.625])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(coords, coords), min_size=1, max_size=300))
def test_snap_and_geohash_properties(spark, points):
    df = spark.createDataFrame(points, "lat double, lng double")
    df = with_geohash(with_geohash(df, 3, out="g3"), 7, out="g7").select("lat", "lng", snap("lat").alias("s"), "g3", "g7")
    for row in df.collect():
        assert row.s == java_round_2(row.lat)
        assert row.g7.startswith(row.g3)
        assert row.g7 == bisect_geohash(row.lat, row.lng, 7)

"""Model-based reports: held-out accuracy and clustering quality against simple baselines."""

import math
import os
from thermotill.operators.spatial import restaurant_location_clusters


def _sse(rows, centres):
    total = 0.0
    for lat, lng, c in rows:
        clat, clng = centres[c]
        total += (lat - clat) ** 2 + (lng - clng) ** 2
    return total


def test_location_clusters_cover_every_location_and_beat_one_cluster(spark, tables_small):
    restaurants = spark.read.parquet(os.path.join(tables_small, "restaurants.parquet"))
    out = restaurant_location_clusters(restaurants, k=4, seed=1)
    located = restaurants.where("lat IS NOT NULL AND lng IS NOT NULL").select("id", "lat", "lng").distinct()
    assert out.select("id", "lat", "lng").exceptAll(located).count() == 0
    assert located.exceptAll(out.select("id", "lat", "lng")).count() == 0
    rows = [(r.lat, r.lng, r.cluster) for r in out.collect()]
    centres = {r.cluster: (r.center_lat, r.center_lng) for r in out.collect()}
    mean_lat = sum(r[0] for r in rows) / len(rows)
    mean_lng = sum(r[1] for r in rows) / len(rows)
    assert _sse(rows, centres) < _sse([(a, b, 0) for a, b, _ in rows], {0: (mean_lat, mean_lng)})
    again = restaurant_location_clusters(restaurants, k=4, seed=1)
    assert sorted(map(tuple, again.select("id", "cluster").collect())) == sorted(
        map(tuple, out.select("id", "cluster").collect())
    )
    assert all(not math.isnan(r.distance_km) for r in out.collect())


def test_connected_components_on_a_long_chain_and_islands(spark):
    from thermotill.operators.spatial import connected_components

    n = 40
    chain = [(i, i + 1) for i in range(100, 100 + n)] + [(7, 3)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src long, dst long")
    ids = sorted({v for e in chain for v in e} | {500})
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    got = {r.id: r.label for r in connected_components(vertices, edges).collect()}
    assert {got[i] for i in range(100, 101 + n)} == {100}
    assert got[7] == 3 and got[3] == 3 and got[500] == 500


def test_connected_components_move_links_few_times(spark):
    from thermotill.operators.spatial import connected_components

    chain = [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in range(101)], "id long")
    context = spark.sparkContext
    context.setJobGroup("components", "connected components of a chain")
    try:
        labels = {r.label for r in connected_components(vertices, edges).collect()}
        jobs = len(context.statusTracker().getJobIdsForGroup("components"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert labels == {0}
    assert jobs <= 40  # each shuffle is a job of its own

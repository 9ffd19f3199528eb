"""Partitioned exports: rerun semantics and partition values."""

import datetime as dt
import os
import tempfile

from thermotill.operators.geohash import geohash_enrichment
from thermotill.plans.jobs import export_partitioned, read_partitioned, run_geohash_enrichment_job
from thermotill.schemas import RESTAURANT_SCHEMA, WEATHER_SCHEMA
from thermotill.sources.sinks import write_csv
from thermotill.sources.tables import read_weather

# Made-up restaurants for the test: an empty and a null city, a city named like a number, no latitude.
ROWS = [
    (1, 10, "Alder", 100, "FR", "Paris", 48.86, 2.35),
    (2, 20, "Birch", 200, "US", "", 41.88, -87.62),
    (3, 20, "Birch", 201, "US", None, 41.88, -87.62),
    (4, 30, "Cedar", 300, "IT", "Milan", None, 9.19),
    (5, 30, "Cedar", 301, "IT", "2", 45.46, 9.19),
]
# Made-up readings for the test.
READINGS = [(2.35, 48.86, 20.5, dt.date(2022, 7, 1), "Paris", "FR"), (2.35, 48.86, 21.5, dt.date(2022, 7, 2), "Paris", "FR")]


def test_partitioned_rerun_replaces_only_written_partitions(spark):
    restaurants = spark.createDataFrame(ROWS, RESTAURANT_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="thermotill-part-"), "out")
    export_partitioned(restaurants, path)
    back = read_partitioned(spark, path, restaurants)
    got = {r.id: r for r in back.collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[2].city is None and got[3].city is None and got[5].city == "2"
    export_partitioned(restaurants.where("id = 1").selectExpr("id", "franchise_id", "'Renamed' AS franchise_name",
        "restaurant_franchise_id", "country", "city", "lat", "lng"), path)
    again = {r.id: r for r in read_partitioned(spark, path, restaurants).collect()}
    assert set(again) == {1, 2, 3, 4, 5}
    assert again[1].franchise_name == "Renamed"


def test_geohash_job_drops_rows_without_coordinates(spark):
    base = tempfile.mkdtemp(prefix="thermotill-geo-")
    spark.createDataFrame(ROWS, RESTAURANT_SCHEMA).write.option("header", True).csv(f"{base}/r")
    spark.createDataFrame(READINGS, WEATHER_SCHEMA).write.option("header", True).csv(f"{base}/w")
    run_geohash_enrichment_job(spark, f"{base}/r", f"{base}/w", f"{base}/out", rejected_path=f"{base}/rejected")
    out = spark.read.parquet(f"{base}/out")
    assert out.where("id = 1").count() == 2
    assert out.where("id = 4").count() == 0
    assert out.where("id IN (2, 3, 5)").where("avg_tmpr_c IS NULL").count() == 3
    assert [r.id for r in spark.read.parquet(f"{base}/rejected").collect()] == [4]


def test_geohash_enrichment_keeps_every_located_restaurant(spark):
    restaurants = spark.createDataFrame(ROWS, RESTAURANT_SCHEMA)
    weather = spark.createDataFrame(READINGS, WEATHER_SCHEMA)
    out = geohash_enrichment(restaurants, weather)
    assert {r.id for r in out.collect()} == {1, 2, 3, 5}
    assert out.count() == 2 + 3


def test_quarantine_split_outputs(spark, tables_odd):
    from thermotill.operators.quality import split_valid, validate_receipts

    receipts = spark.read.parquet(os.path.join(tables_odd, "receipts.parquet"))
    checked = validate_receipts(receipts)
    base = tempfile.mkdtemp(prefix="thermotill-split-")
    split_valid(checked, f"{base}/valid", f"{base}/quarantine")
    good = spark.read.parquet(f"{base}/valid")
    bad = spark.read.parquet(f"{base}/quarantine")
    assert good.count() + bad.count() == receipts.count()
    assert "reasons" not in good.columns and set(receipts.columns) < set(bad.columns)
    assert bad.where("size(reasons) = 0").count() == 0
    assert good.exceptAll(receipts).count() == 0


def test_geohash_neighbours_wrap_in_longitude_not_latitude(spark):
    from thermotill.operators.geohash import geohash_neighbor_enrichment

    # Made-up restaurants and readings for the test, on both sides of the antimeridian and near a pole.
    restaurants = spark.createDataFrame(
        [(1, 1, "A", 1, "FJ", "Suva", 0.1, 179.9), (2, 1, "A", 2, "AQ", "Pole", 89.95, 0.0)], RESTAURANT_SCHEMA
    )
    day = dt.date(2022, 1, 1)
    weather = spark.createDataFrame(
        [(-179.9, 0.1, 30.0, day, "x", "x"), (0.0, -89.95, -40.0, day, "y", "y")], WEATHER_SCHEMA
    )
    got = {(r.id, r.n_readings, r.avg_tmpr_c) for r in geohash_neighbor_enrichment(restaurants, weather).collect()}
    assert got == {(1, 1, 30.0)}


def test_csv_keeps_empty_text_leading_zeros_and_line_breaks(spark):
    base = tempfile.mkdtemp(prefix="thermotill-csv-")
    # Made-up readings for the test: text that a reader could take for a number or for nothing.
    rows = [(1.5, 48.86, 0.0, dt.date(2022, 7, 1), "", "01"), (2.5, None, None, None, None, "a\nb"), (3.5, 1.0, 2.0, None, " x ", None)]
    weather = spark.createDataFrame(rows, WEATHER_SCHEMA)
    write_csv(weather.select("country", "city", "wthr_date", "lat", "lng", "avg_tmpr_c"), f"{base}/w")
    back = read_weather(spark, f"{base}/w").select(weather.columns)
    assert back.schema == WEATHER_SCHEMA
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_geohash_job_keeps_text_as_it_is(spark):
    base = tempfile.mkdtemp(prefix="thermotill-geo-")
    # A made-up restaurant for the test.
    write_csv(spark.createDataFrame([(1, 10, "007", 100, "01", "A", 48.86, 2.35)], RESTAURANT_SCHEMA), f"{base}/r")
    write_csv(spark.createDataFrame(READINGS, WEATHER_SCHEMA), f"{base}/w")
    run_geohash_enrichment_job(spark, f"{base}/r", f"{base}/w", f"{base}/out")
    like = geohash_enrichment(spark.createDataFrame([], RESTAURANT_SCHEMA), spark.createDataFrame([], WEATHER_SCHEMA))
    rows = read_partitioned(spark, f"{base}/out", like).collect()
    assert [(row.franchise_name, row.country) for row in rows] == [("007", "01")] * 2

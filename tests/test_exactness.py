"""Values that must survive files and statistics exactly; all rows are made up for the tests."""

import datetime as dt
import math

from pyspark.sql import functions as F

from thermotill.operators import demand, sampling, spatial
from thermotill.schemas import PROFILE_FEED_SCHEMA, RECEIPT_SCHEMA, WEATHER_SCHEMA
from thermotill.sources.scratch import scratch_dir
from thermotill.sources.sinks import write_csv
from thermotill.sources.tables import CSV_READ_EXACT
from thermotill.live import jobs
from thermotill.live.io import await_query

TEXTS = ["two\nlines", 'a "quoted" word', "back\\slash", "", None, "  spaces ", "comma, and\r\nreturn"]


def rows_of(spark, schema, rows):
    """Rows given as dicts; missing columns are null."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_text_passes_through_csv_files_and_the_stream(spark):
    feed = rows_of(spark, PROFILE_FEED_SCHEMA, [{"id": str(i), "city": text} for i, text in enumerate(TEXTS)])
    base = scratch_dir(spark, "exact")
    write_csv(feed, f"{base}/in")
    back = spark.read.schema(feed.schema).option("header", True).options(**CSV_READ_EXACT).csv(f"{base}/in")
    assert {r.id: r.city for r in back.collect()} == {str(i): text for i, text in enumerate(TEXTS)}
    await_query(jobs.start_promo_stream(spark, f"{base}/in", f"{base}/out", available_now=True))
    out = {r.id: r.city for r in jobs.read_promo_output(spark, f"{base}/out").collect()}
    assert out == {str(i): text for i, text in enumerate(TEXTS)}


def test_constant_temperature_has_no_slope_and_no_correlation(spark):
    receipts, weather = [], []
    for day in range(1, 13):
        when = dt.datetime(2022, 5, day, 12)
        receipts += [{"id": 1, "franchise_id": 1, "lat": 1.0, "lng": 2.0, "total_cost": 9.0, "date_time": when}] * day
        weather.append({"lat": 1.0, "lng": 2.0, "avg_tmpr_c": 0.1, "wthr_date": when.date()})
    receipts, weather = rows_of(spark, RECEIPT_SCHEMA, receipts), rows_of(spark, WEATHER_SCHEMA, weather)
    line = demand.demand_temperature_regression(receipts, weather).first()
    assert (line.n, line.slope, line.intercept, line.r2) == (12, None, None, None)
    assert demand.temperature_demand_correlation(receipts, weather).first().correlation is None


def test_samples_do_not_depend_on_how_files_are_split(spark, tables_small):
    found = []
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "200k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            receipts = spark.read.parquet(f"{tables_small}/receipts.parquet")
            picked = sampling.stratified_receipt_sample(receipts, 5).select("receipt_id", "sample_rank")
            shares = sampling.sampled_size_share_by_country(receipts)
            found.append((sorted(picked.collect()), sorted(shares.select("country", "order_size", "sampled").na.fill("").collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]


def test_every_location_has_a_nearest_station(spark):
    places = spark.createDataFrame([(1, math.nan, 2.0), (2, 10.0, 20.0)], "id long, lat double, lng double")
    weather = spark.createDataFrame([(5.0, 6.0), (10.1, 20.0)], "lat double, lng double")
    rows = {r.id: r for r in spatial.nearest_weather_station(places, weather).orderBy(F.col("id")).collect()}
    assert (rows[1].station_lat, rows[1].station_lng, math.isnan(rows[1].distance_km)) == (5.0, 6.0, True)
    assert rows[2].station_lat == 10.1

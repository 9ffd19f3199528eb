"""The order profile on a small hand-computed case and its laws."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from thermotill.operators.enrich import enrich_receipts
from thermotill.operators.profile import order_profile, receipt_metrics, warm_day_promo_profile
from thermotill.plans.jobs import read_profile_csv, run_batch_job
from thermotill.schemas import RECEIPT_SCHEMA, WEATHER_SCHEMA

T = dt.datetime
D = dt.date

# Made-up receipts for the test: size boundaries, the year edge, a null coordinate and a
# cell without weather.
RECEIPTS = [
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r01", 10.0, 0.1, T(2022, 7, 1, 9)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r02", 10.01, 0.5, T(2022, 7, 1, 10)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r03", 30.0, 0.0, T(2022, 7, 1, 11)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r04", 30.01, None, T(2022, 7, 1, 12)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r05", 100.0, 0.0, T(2022, 7, 1, 13)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r06", 100.01, 0.0, T(2022, 7, 1, 14)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r07", 0.0, 0.0, T(2022, 7, 1, 15)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r08", None, 0.0, T(2022, 7, 1, 23, 59, 59)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r09", 20.0, 0.0, T(2022, 1, 1, 12)),
    (1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r10", 20.0, 0.0, T(2021, 12, 31, 12)),
    (2, 20, "Birch", 200, "US", "Chicago", 41.875, -87.625, "r11", -5.0, 0.0, T(2022, 7, 1, 12)),
    (3, 20, "Birch", 201, "US", "Chicago", None, -87.625, "r12", 20.0, 0.0, T(2022, 7, 1, 12)),
    (4, 30, "Cedar", 300, "IT", "Milan", 45.464, 9.19, "r13", 20.0, 0.0, T(2022, 7, 1, 12)),
]
# Made-up readings for the test: a repeated reading, two temperatures in one cell and a null latitude.
WEATHER = [
    (2.349, 48.861, 25.0, D(2022, 7, 1), "Paris 4e", "FR"),
    (2.349, 48.861, 0.0, D(2022, 1, 1), "Paris 4e", "FR"),
    (2.349, 48.861, 8.0, D(2021, 12, 31), "Paris 4e", "FR"),
    (-87.62, 41.88, 25.5, D(2022, 7, 1), "Chicago", "US"),
    (-87.62, 41.88, 25.5, D(2022, 7, 1), "Chicago", "US"),
    (-87.62, 41.88, 26.0, D(2022, 7, 1), "Chicago", "US"),
    (-87.62, None, 20.0, D(2022, 7, 1), "Chicago", "US"),
]
EXPECTED = {
    (1, 10, "Alder", 100, "FR", "Paris", 48.86, 2.35, D(2022, 7, 1), 25.0, 2, 1, 2, 2, 1, "Small"),
    (2, 20, "Birch", 200, "US", "Chicago", 41.88, -87.62, D(2022, 7, 1), 25.5, 2, 0, 0, 0, 0, "Tiny"),
    (2, 20, "Birch", 200, "US", "Chicago", 41.88, -87.62, D(2022, 7, 1), 26.0, 1, 0, 0, 0, 0, "Tiny"),
}


def frames(spark):
    return spark.createDataFrame(RECEIPTS, RECEIPT_SCHEMA), spark.createDataFrame(WEATHER, WEATHER_SCHEMA)


def test_hand_computed_profile(spark):
    receipts, weather = frames(spark)
    got = {tuple(r) for r in order_profile(receipts, weather).collect()}
    assert got == EXPECTED


def test_profile_equals_grouped_enrichment(spark, tables_odd):
    receipts = spark.read.parquet(os.path.join(tables_odd, "receipts.parquet"))
    weather = spark.read.parquet(os.path.join(tables_odd, "weather.parquet"))
    fast = order_profile(receipts, weather)
    direct = receipt_metrics(enrich_receipts(receipts, weather))
    assert fast.exceptAll(direct).count() == 0 and direct.exceptAll(fast).count() == 0


def test_counts_sum_to_enriched_rows(spark, tables_small):
    receipts = spark.read.parquet(os.path.join(tables_small, "receipts.parquet"))
    weather = spark.read.parquet(os.path.join(tables_small, "weather.parquet"))
    total = order_profile(receipts, weather).select(
        sum(F.col(c) for c in ("erroneous_orders_data", "tiny_orders", "small_orders", "medium_orders", "large_orders")).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert total == enrich_receipts(receipts, weather).count()


def test_promo_flags(spark):
    receipts, weather = frames(spark)
    flags = {(r.avg_tmpr_c, r.promo_cold_drinks) for r in warm_day_promo_profile(receipts, weather).collect()}
    assert flags == {(25.0, False), (25.5, True), (26.0, True)}


def test_csv_batch_job_and_rerun(spark):
    receipts, weather = frames(spark)
    base = tempfile.mkdtemp(prefix="thermotill-csv-")
    receipts.write.option("header", True).csv(f"{base}/receipts")
    weather.write.option("header", True).csv(f"{base}/weather")
    run_batch_job(spark, f"{base}/receipts", f"{base}/weather", f"{base}/out")
    first = {tuple(r) for r in read_profile_csv(spark, f"{base}/out").collect()}
    assert len(first) == 3
    run_batch_job(spark, f"{base}/receipts", f"{base}/weather", f"{base}/out")
    again = read_profile_csv(spark, f"{base}/out").collect()
    assert len(again) == 3 and {tuple(r) for r in again} == first
    ids = sorted(r.id for r in again)
    assert ids == ["1", "2", "2"]


def test_text_dates_parse_and_junk_drops(spark):
    from thermotill.sources.tables import read_receipts

    receipts, weather = frames(spark)
    base = tempfile.mkdtemp(prefix="thermotill-junk-")
    text = receipts.withColumn("date_time", F.date_format("date_time", "yyyy-MM-dd'T'HH:mm:ss"))
    # A made-up junk timestamp, so that type inference leaves the column as text.
    junk = spark.createDataFrame(
        [(1, 10, "Alder", 100, "FR", "Paris", 48.856, 2.352, "r99", 20.0, 0.0, "not a time")],
        text.schema,
    )
    text.unionByName(junk).write.option("header", True).csv(f"{base}/receipts")
    declared, inferred = read_receipts(spark, f"{base}/receipts"), read_receipts(spark, f"{base}/receipts", schema=None)
    assert dict(declared.dtypes)["date_time"] == "timestamp_ntz"
    assert dict(inferred.dtypes)["date_time"] == "string"
    for loaded in (declared, inferred):
        got = {tuple(r) for r in order_profile(loaded, weather).collect()}
        assert {(str(r[0]),) + r[1:] for r in got} == {(str(r[0]),) + r[1:] for r in EXPECTED}

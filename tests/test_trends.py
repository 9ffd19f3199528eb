"""Reports over daily series and settled receipts, on rows made up for the tests."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from thermotill.operators.demand import write_restaurant_days
from thermotill.operators.geohash import shareable_demand_map
from thermotill.operators.trends import demand_level_shifts, promotion_control_restaurants
from thermotill.sources.tables import read_table

RECEIPT = "id long, country string, city string, date_time timestamp_ntz"


def _receipts(spark, series, city="Lyon"):
    """Receipts for daily counts given per restaurant id."""
    new_year = dt.datetime(2022, 1, 1, 12)
    rows = [(i, "FR", city, new_year + dt.timedelta(days=d), int(n)) for i, counts in series.items() for d, n in enumerate(counts) if n]
    made = spark.createDataFrame(rows, RECEIPT + ", n int")
    return made.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).drop("n", "copy")


def test_level_shift_is_found(spark):
    step = [2] * 100 + [5] * 265
    flat = [1] * 365
    edge = [9] * 10 + [1] * 355  # the change lies too near the start; the first allowed day explains most
    rows = {r.id: r for r in demand_level_shifts(_receipts(spark, {1: step, 2: flat, 3: edge})).collect()}
    assert set(rows) == {1, 3}
    assert rows[1][1:] == (dt.date(2022, 4, 11), 2.0, 5.0, 1.0)
    assert rows[3].shift_day == dt.date(2022, 1, 29) and rows[3].after_avg == 1.0


def test_controls_are_the_same_in_small_blocks(spark):
    random = np.random.default_rng(5)
    series = {i: random.integers(0, 3, 365) for i in range(24)}
    series[30] = series[31] = series[7]  # ties go to the smaller id
    receipts = _receipts(spark, series, " Lyon").unionByName(_receipts(spark, {7: [1], 50: [3], 51: [1, 1]}, "NICE"))
    whole = sorted(map(tuple, promotion_control_restaurants(receipts).collect()))
    assert sorted(map(tuple, promotion_control_restaurants(receipts, block_rows=5).collect())) == whole
    counts = {i: np.array(counts) for i, counts in series.items()}
    counts[7] = counts[7] + np.eye(1, 365, dtype=int)[0]
    for restaurant in (0, 30):
        expected = sorted((-round(np.corrcoef(counts[restaurant], counts[i])[0, 1], 9), i) for i in counts if i != restaurant)[:5]
        assert [row[2] for row in whole if row[0] == restaurant] == [i for _, i in expected]
    assert {row[2] for row in whole if row[0] == 50} == {7, 51}


def test_small_cells_merge_until_shareable(spark):
    at = dt.datetime(2022, 5, 1)
    near = [(i, 48.85, 2.35, 10.0, at) for i in range(5)] + [(0, 48.85, 2.35, float("nan"), at)]
    spread = [(10 + i, 43.0 + i / 4, 5.0, None, at) for i in range(5)] + [(10, 43.0, 5.0, None, at)]
    alone = [(20, -33.0, 151.0, 1.0, at), (21, None, 151.0, 1.0, at), (22, 48.85, 2.35, 1.0, at.replace(year=2021))]
    receipts = spark.createDataFrame(near + spread + alone, "id long, lat double, lng double, total_cost double, date_time timestamp_ntz")
    rows = sorted((len(r.geohash), r.restaurants, r.receipts, r.revenue) for r in shareable_demand_map(receipts).collect())
    assert rows[-1] == (5, 5, 6, 50.0)
    assert len(rows) == 2 and rows[0][0] < 5 and rows[0][1:] == (5, 6, None)


def test_unsettled_receipts_are_set_aside_whole(spark, tables_odd):
    receipts, weather = read_table(spark, tables_odd, "receipts"), read_table(spark, tables_odd, "weather")
    base = tempfile.mkdtemp(prefix="thermotill-days-")
    table, aside = os.path.join(base, "report"), os.path.join(base, "aside")
    for _ in range(2):  # a rerun replaces both outputs
        write_restaurant_days(receipts, weather, table, aside)
    versions = receipts.select("receipt_id", "id", "lat", "lng", "total_cost", "discount", "date_time").distinct()
    odd = versions.groupBy("receipt_id").agg((F.count("*") > 1).alias("many"), F.max("date_time").alias("time"))
    expected = receipts.join(odd.where("many or time is null"), "receipt_id", "left_semi").select(*receipts.columns)
    kept = spark.read.parquet(aside)
    assert kept.columns == receipts.columns and kept.count() > 0
    assert kept.exceptAll(expected).count() == 0 and expected.exceptAll(kept).count() == 0
    in_year = odd.where("not many and year(time) = 2022").count()
    assert spark.read.parquet(table).agg(F.sum("receipts")).first()[0] == in_year

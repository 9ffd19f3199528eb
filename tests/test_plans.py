"""Plan checks: no Python evaluation, no nested-loop or cartesian joins, pushed filters and pruned scans."""

import pytest
from pyspark.sql import functions as F

from thermotill.operators import geohash, quality, revenue, weather
from thermotill.plans import reports
from thermotill.plans.jobs import export_partitioned, read_partitioned
from thermotill.sources.tables import read_table

BATCH_REPORTS = [
    name for name in dir(reports)
    if not name.startswith("_") and callable(getattr(reports, name)) and name not in {
        "read_table", "register_sql_functions", "items_sql", "order_profile_parquet_export",
        "restaurant_location_clusters", "daily_receipt_forecast", "nearest_weather_station",
        "restaurant_site_clusters",
    } and getattr(reports, name).__module__ == reports.__name__
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_and_no_pairwise_joins(spark, tables_small, name):
    plan = _plan(getattr(reports, name)(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, f"{name} uses {node}"


def test_plans_behind_written_reports(spark, tables_small):
    """These reports return tables read back from their outputs, so the plans that fill the outputs are checked here."""
    restaurants, readings, receipts, feed = (
        read_table(spark, tables_small, name) for name in ("restaurants", "weather", "receipts", "profile_feed")
    )
    for rows in (
        geohash.geohash_enrichment(restaurants, readings),
        weather.weather_quarantine(readings),
        quality.validate_receipts(receipts),
        quality.validate_feed(feed),
    ):
        for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert node not in _plan(rows)


def test_profile_scan_is_pruned_and_filtered(spark, tables_small):
    plan = _plan(reports.batch_order_profile(spark, tables_small))
    receipt_scan = [line for line in plan.splitlines() if "receipts.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(date_time), GreaterThanOrEqual(date_time" in receipt_scan
    assert "receipt_id" not in receipt_scan and "discount" not in receipt_scan


def test_top_k_is_limited_before_the_shuffle(spark, tables_small):
    plan = _plan(reports.weather_extremes_top_k(spark, tables_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stratified_sample_is_limited_before_the_shuffle(spark, tables_small):
    plan = _plan(reports.stratified_receipt_sample(spark, tables_small))
    assert "WindowGroupLimit" in plan


STEP_NAMES = [
    "filter_year", "derive_date", "prefix_weather_columns", "filter_above_freezing", "filter_valid_coordinates",
    "snap_coordinates", "items_count_step", "real_total_cost_step", "order_size_step", "geohash_precision",
    "prepare_receipts", "prepare_weather", "join_weather_day_location", "order_size_counts", "receipt_metrics",
    "promo_cold_drinks", "sql_round_coordinate", "sql_order_size", "sql_geohash",
]


@pytest.mark.parametrize("name", STEP_NAMES)
def test_steps_stay_in_the_jvm(spark, tables_small, name):
    from thermotill.plans import steps

    plan = _plan(getattr(steps, name)(spark, tables_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, f"{name} uses {node}"


def test_rolling_revenue_moves_only_daily_totals(spark):
    """The calendar is filled in place: totals move once by restaurant and day and once by restaurant."""
    receipts = spark.sql(
        "SELECT id, CAST(day AS TIMESTAMP_NTZ) AS date_time, 5.0D AS total_cost FROM range(3), "
        "(SELECT explode(array('2022-01-01', '2022-01-04', '2022-01-12')) AS day)"
    )
    rolling = revenue.restaurant_rolling_revenue(receipts.repartition(4))
    assert _plan(rolling).count("Exchange hashpartitioning") == 2
    rows = rolling.where("id = 1").orderBy("day").collect()
    assert [r.receipts for r in rows] == [1, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 1]
    assert [r.rolling_7d for r in rows] == [5.0] * 3 + [10.0] * 4 + [5.0] * 3 + [0.0, 5.0]


def test_enrichment_rows_are_written_where_they_are_made(spark, tmp_path):
    """A busy cell: 200 restaurants and 5,000 readings make a million rows, but only packed inputs are moved."""
    restaurants = spark.range(200).selectExpr(
        "id", "id AS franchise_id", "'f' AS franchise_name", "id AS restaurant_franchise_id", "'FR' AS country", "'Paris' AS city",
        "48.85D AS lat", "2.35D AS lng",
    )
    readings = spark.range(5000).selectExpr("48.86D AS lat", "2.36D AS lng", "id / 10D AS avg_tmpr_c", "date_add(date'2022-01-01', int(id)) AS wthr_date")
    rows = geohash.geohash_enrichment(restaurants, readings)
    lines = _plan(rows).splitlines()
    assert min(i for i, x in enumerate(lines) if "Exchange" in x) > max(i for i, x in enumerate(lines) if "Generate explode" in x)
    export_partitioned(rows, str(tmp_path / "rows"), gather=False)
    back = read_partitioned(spark, str(tmp_path / "rows"), rows)
    assert back.count() == back.select("id", "wthr_date").distinct().count() == 1_000_000


def test_a_city_with_many_cells_is_shared_between_tasks(spark):
    """64 cells of one city with few rows each: no task gets most of the city."""
    place = ["48 + 0.2D * (id % 8) AS lat", "2 + 0.4D * floor(id / 8) AS lng"]
    restaurants = spark.range(64).selectExpr(
        "id", "id AS franchise_id", "'f' AS franchise_name", "id AS restaurant_franchise_id", "'FR' AS country", "'Paris' AS city", *place
    )
    readings = spark.range(64).selectExpr(*place, "1.5D AS avg_tmpr_c", "date'2022-01-01' AS wthr_date")
    rows = geohash.geohash_enrichment(restaurants, readings)
    shares = [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) >= 64 and max(shares) <= sum(shares) / 2

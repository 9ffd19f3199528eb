"""Refreshing a stored order profile, and lateness whatever the batches."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from thermotill.operators.arrivals import arrival_minutes, late_receipts, refresh_order_profile
from thermotill.operators.profile import PROFILE_COLUMNS, order_profile
from thermotill.sources.tables import read_table


def test_refresh_replaces_only_changed_days(spark, tables_small):
    receipts, weather, log = (read_table(spark, tables_small, name) for name in ("receipts", "weather", "receipt_arrivals"))
    table = os.path.join(tempfile.mkdtemp(prefix="thermotill-refresh-"), "profile")
    since = dt.datetime(2022, 11, 1)
    # The last run knew only receipts that arrived before; an early row marked by hand must survive.
    late = log.where(F.col("received_at") >= F.lit(since).cast("timestamp_ntz")).select("receipt_id").distinct()
    before = order_profile(receipts.join(late, "receipt_id", "left_anti"), weather)
    marked = before.withColumn("tiny_orders", F.when(F.col("date") < "2022-10-05", 99).otherwise(F.col("tiny_orders")).cast("long"))
    marked.withColumn("month", F.date_format("date", "yyyy-MM")).write.partitionBy("month").parquet(table)

    def stored():
        return spark.read.parquet(table).select(*PROFILE_COLUMNS).collect()

    refresh_order_profile(table, receipts, weather, log, since)
    first = stored()
    refresh_order_profile(table, receipts, weather, log, since)
    assert_same_rows(stored(), first, PROFILE_COLUMNS)
    full = order_profile(receipts, weather).collect()
    assert_same_rows(
        [row for row in first if row.date >= dt.date(2022, 11, 12)], [row for row in full if row.date >= dt.date(2022, 11, 12)], PROFILE_COLUMNS
    )
    early = [row for row in first if row.date < dt.date(2022, 10, 5)]
    assert early and all(row.tiny_orders == 99 for row in early)


def test_lateness_follows_arrival_times(spark):
    day = lambda n, hour=0: dt.datetime(2022, 12, n, hour)
    # Made-up deliveries for the test: (issued, received).
    lines = [(day(1), day(1, 1)), (day(3), day(3, 1)), (day(2, 5), day(3, 1)), (day(2), day(4)), (day(1, 12), day(9)), (None, day(4)), (day(4), None)]
    log = spark.createDataFrame(lines, "date_time timestamp_ntz, received_at timestamp_ntz")
    rows = sorted(map(tuple, late_receipts(arrival_minutes(log)).collect()))
    assert rows == [
        (dt.date(2022, 12, 1), 2, 1, 2, 36 * 3600.0),
        (dt.date(2022, 12, 2), 2, 1, 1, 24 * 3600.0),
        (dt.date(2022, 12, 3), 1, 0, None, None),
    ]

"""Stream laws: batch splits do not change results, restarts neither lose nor repeat input."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from thermotill.operators.profile import order_profile, with_cold_drinks_promo
from thermotill.operators.sessions import service_sessions
from thermotill.schemas import PROFILE_FEED_SCHEMA, PROFILE_SCHEMA, RECEIPT_ARRIVAL_SCHEMA, RECEIPT_SCHEMA
from thermotill.sources.sinks import CSV_VERBATIM
from thermotill.live import jobs
from thermotill.plans import streams
from thermotill.live.io import await_query, keyed_table_writer, read_keyed_table, read_table_stream, start_keyed


def _split_copy(spark, tables, name, parts):
    """Write a table as several files so that a stream reads it in several batches."""
    folder = tempfile.mkdtemp(prefix="thermotill-split-")
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_profile_stream_independent_of_batches(spark, tables_odd):
    folder = _split_copy(spark, tables_odd, "receipts", 6)
    weather = spark.read.parquet(os.path.join(tables_odd, "weather.parquet"))
    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    stream = read_table_stream(spark, folder, "receipts", RECEIPT_SCHEMA, max_files_per_trigger=1)
    q = jobs.start_order_profile_stream(stream, weather, f"{base}/t", f"{base}/c", available_now=True)
    await_query(q, 600)
    assert len(q.recentProgress) >= 6
    batch = order_profile(spark.read.parquet(os.path.join(tables_odd, "receipts.parquet")), weather)
    assert _same(jobs.read_order_profile(spark, f"{base}/t"), batch)


def test_hot_restaurant_alerts_come_once(spark):
    hour = dt.datetime(2022, 3, 1, 12)
    # Made-up receipts for the test: restaurant 1 and one without id reach the threshold, restaurant 2 does not.
    def deliver(folder, number, ids):
        rows = [(i, "FR", f"City {number}", f"r{number}-{k}", hour + dt.timedelta(minutes=k)) for k, i in enumerate(ids)]
        spark.createDataFrame(rows, "id long, country string, city string, receipt_id string, date_time timestamp_ntz").coalesce(
            1
        ).write.mode("append").parquet(folder)

    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    source = f"{base}/receipts.parquet"
    for number, ids in enumerate([[1, 1, 2], [1, None, None, None], [1, 1, 2]]):
        deliver(source, number, ids)
        stream = read_table_stream(spark, base, "receipts", RECEIPT_SCHEMA, max_files_per_trigger=1)
        query = jobs.start_hot_restaurant_stream(stream, f"{base}/n", f"{base}/a", f"{base}/c", 3, available_now=True)
        await_query(query, 600)
    sent = spark.read.parquet(f"{base}/a")
    assert sorted((r.id or 0, r.receipts, r.batch) for r in sent.collect()) == [(0, 3, 1), (1, 3, 1)]
    final = jobs.read_hot_restaurant_alerts(spark, f"{base}/n", f"{base}/a").collect()
    assert sorted((r.id or 0, r.receipts, r.city) for r in final) == [(0, 3, "City 1"), (1, 5, "City 0")]


def test_copy_counts_independent_of_batches(spark, tables_odd):
    folder = _split_copy(spark, tables_odd, "profile_feed", 5)
    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    cols = tuple(f.name for f in PROFILE_FEED_SCHEMA.fields)
    stream = read_table_stream(spark, folder, "profile_feed", PROFILE_FEED_SCHEMA, max_files_per_trigger=1)
    await_query(start_keyed(jobs.copies_updates(stream, cols), f"{base}/t", f"{base}/c", available_now=True), 600)
    got = jobs.read_copies(spark, f"{base}/t", cols)
    feed = spark.read.parquet(os.path.join(tables_odd, "profile_feed.parquet"))
    assert _same(got, feed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))


def test_sessions_independent_of_batches(spark, tables_odd):
    folder = _split_copy(spark, tables_odd, "receipts", 4)
    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    stream = read_table_stream(spark, folder, "receipts", RECEIPT_SCHEMA, max_files_per_trigger=1)
    await_query(start_keyed(jobs.receipt_time_updates(stream), f"{base}/t", f"{base}/c", available_now=True), 600)
    events = read_keyed_table(spark, f"{base}/t", ("id", "date_time"), ("receipts", "gross"))
    receipts = spark.read.parquet(os.path.join(tables_odd, "receipts.parquet"))
    direct = service_sessions(
        receipts.where("date_time IS NOT NULL").groupBy("id", "date_time").agg(
            F.count(F.lit(1)).alias("receipts"), F.sum("total_cost").alias("gross")
        )
    )
    assert _same(service_sessions(events), direct)


def test_sessions_cross_midnight(spark):
    t = dt.datetime
    # Made-up receipt times for the test: a session across midnight and two receipts at one instant.
    rows = [
        (1, t(2022, 3, 1, 23, 50), 1, 1.0),
        (1, t(2022, 3, 2, 0, 10), 1, 2.0),
        (1, t(2022, 3, 2, 0, 40), 1, 3.0),
        (1, t(2022, 3, 2, 0, 50), 1, None),
        (2, t(2022, 3, 1, 12, 0), 2, 5.0),
    ]
    events = spark.createDataFrame(rows, "id long, date_time timestamp_ntz, receipts long, gross double")
    got = sorted(tuple(r) for r in service_sessions(events).collect())
    assert got == [
        (1, t(2022, 3, 1, 23, 50), t(2022, 3, 2, 0, 10), 2, 3.0),
        (1, t(2022, 3, 2, 0, 40), t(2022, 3, 2, 0, 50), 2, 3.0),
        (2, t(2022, 3, 1, 12, 0), t(2022, 3, 1, 12, 0), 2, 5.0),
    ]


def _write_csv(spark, rows, schema, folder, name):
    tmp = tempfile.mkdtemp(prefix="thermotill-csvpart-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").option("header", True).options(
        **CSV_VERBATIM
    ).csv(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
    with open(os.path.join(tmp, part), encoding="utf-8") as src, open(os.path.join(folder, name), "w", encoding="utf-8") as dst:
        dst.write(src.read())


def test_promo_stream_restart_and_short_files(spark):
    d = dt.date
    # Made-up profile rows for the test: a 16-column row with a trailing space, and 22-column rows.
    short = [("1", "10", "Alder", "100", "FR", "Paris ", 48.86, 2.35, d(2022, 7, 1), 25.0, 2, 1, 2, 2, 1, "Small")]
    full = [
        ("2", "20", "Birch", "200", "US", "Chicago", 41.88, -87.62, d(2022, 7, 1), 25.5, 2, 0, 0, 0, 0, "Tiny",
         "r11", -5.0, 0.0, -5.0, 0, "Erroneous"),
        ("3", "20", "", "201", "US", None, None, None, d(2022, 7, 2), None, 0, 0, 0, 0, 0, "Tiny",
         None, None, None, None, None, None),
    ]
    source = tempfile.mkdtemp(prefix="thermotill-src-")
    target = os.path.join(tempfile.mkdtemp(prefix="thermotill-out-"), "out")
    _write_csv(spark, short, PROFILE_SCHEMA, source, "a.csv")
    await_query(jobs.start_promo_stream(spark, source, target, available_now=True), 600)
    first = jobs.read_promo_output(spark, target).collect()
    assert len(first) == 1 and first[0].receipt_id is None and first[0].promo_cold_drinks is False
    assert first[0].city == "Paris "
    await_query(jobs.start_promo_stream(spark, source, target, available_now=True), 600)
    assert jobs.read_promo_output(spark, target).count() == 1
    _write_csv(spark, full, PROFILE_FEED_SCHEMA, source, "b.csv")
    await_query(jobs.start_promo_stream(spark, source, target, available_now=True), 600)
    out = {r.id: r for r in jobs.read_promo_output(spark, target).collect()}
    assert set(out) == {"1", "2", "3"}
    assert out["2"].promo_cold_drinks is True and out["2"].items_count == 0
    assert out["3"].promo_cold_drinks is False and out["3"].franchise_name == ""


def test_promo_stream_equals_batch(spark, tables_odd):
    feed = spark.read.parquet(os.path.join(tables_odd, "profile_feed.parquet"))
    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    stream = read_table_stream(spark, tables_odd, "profile_feed", PROFILE_FEED_SCHEMA)
    await_query(jobs.start_promo_stream(spark, "", f"{base}/out", feed=stream, available_now=True), 600)
    assert _same(jobs.read_promo_output(spark, f"{base}/out"), with_cold_drinks_promo(feed))


def test_failed_stream_is_reported(spark):
    source = tempfile.mkdtemp(prefix="thermotill-src-")
    with open(os.path.join(source, "bad.csv"), "w", encoding="utf-8") as f:
        f.write("id,value\n1,x\n")
    stream = spark.readStream.schema("id string, value string").option("header", True).csv(source)
    failing = stream.select(F.raise_error(F.lit("made-up failure for the test")).alias("x"))
    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    q = failing.writeStream.format("parquet").option("checkpointLocation", f"{base}/c").trigger(availableNow=True).start(f"{base}/o")
    with pytest.raises(Exception):
        await_query(q, 600)


def test_keyed_tables_are_merged_into_snapshots(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="thermotill-keyed-"), "table")
    write = keyed_table_writer(path, keys=("key",), snapshot_every=3)
    batches = [[(n % 4, n), (None, -n)] for n in range(8)]
    for number, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "key long, value long"), number)
    write(spark.createDataFrame(batches[5], "key long, value long"), 5)  # a batch that is repeated after a failure
    snapshots = spark.read.parquet(f"{path}-snapshots")
    assert {row.upto: row["count"] for row in snapshots.groupBy("upto").count().collect()} == {2: 4, 5: 5}
    expected = {key: value for rows in batches for key, value in rows}
    assert dict(map(tuple, read_keyed_table(spark, path, ("key",), ("value",)).collect())) == expected


def test_promo_sales_independent_of_batches_and_restarts(spark, tables_odd):
    base = tempfile.mkdtemp(prefix="thermotill-stream-")
    whole = streams.stream_promo_sales(spark, tables_odd)
    feeds, logs = _split_copy(spark, tables_odd, "profile_feed", 4), _split_copy(spark, tables_odd, "receipt_arrivals", 3)
    for _ in range(2):  # the second start finds every delivery once more
        feed = read_table_stream(spark, feeds, "profile_feed", PROFILE_FEED_SCHEMA, max_files_per_trigger=1)
        log = read_table_stream(spark, logs, "receipt_arrivals", RECEIPT_ARRIVAL_SCHEMA, max_files_per_trigger=1)
        for query in jobs.start_promo_sales_streams(feed, log, f"{base}/d", f"{base}/s", f"{base}/c", available_now=True):
            await_query(query, 600)
        assert _same(jobs.read_promo_sales(spark, f"{base}/d", f"{base}/s"), whole)
        again = spark.read.parquet(os.path.join(tables_odd, "receipt_arrivals.parquet"))
        again.write.mode("append").parquet(os.path.join(logs, "receipt_arrivals.parquet"))

"""Approximate and sampled reports checked against exact brute-force answers."""

import math
import os

from pyspark.sql import functions as F

from thermotill.functions import items_count, order_size
from thermotill.operators import sampling


def _receipts(spark, tables):
    return spark.read.parquet(os.path.join(tables, "receipts.parquet"))


def test_approx_distinct_within_bounds(spark, tables_small):
    r = _receipts(spark, tables_small)
    est = sampling.approx_distinct_receipts_by_city_day(r)
    exact = (
        r.where(F.col("date_time").isNotNull())
        .groupBy("country", "city", F.to_date("date_time").alias("day"))
        .agg(F.count_distinct("receipt_id").alias("exact"))
    )
    keys = ["country", "city", "day"]
    rows = {tuple(r[k] for k in keys): r.distinct_receipts for r in est.collect()}
    truth = {tuple(r[k] for k in keys): r.exact for r in exact.collect()}
    assert rows.keys() == truth.keys()
    for key, n in truth.items():
        if n < 100:
            assert rows[key] == n
        else:
            assert abs(rows[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, tables_small):
    r = _receipts(spark, tables_small)
    got = {row.franchise_id: row for row in sampling.approx_cost_quantiles_by_franchise(r).collect()}
    values = {}
    for row in r.select("franchise_id", "total_cost").collect():
        c = row.total_cost
        if c is not None and not math.isnan(c):
            values.setdefault(row.franchise_id, []).append(c)
    assert got.keys() == values.keys()
    for fid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[fid].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[fid], name)
            assert v in vals
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + 1


def test_heavy_restaurants(spark, tables_odd):
    r = _receipts(spark, tables_odd)
    n = r.count()
    exact = {row.id: row["count"] for row in r.groupBy("id").count().collect()}
    got = {row.id: row for row in sampling.approx_heavy_restaurants(r).collect()}
    for rid, c in exact.items():
        if c >= 0.01 * n:
            assert rid in got
        if c < 0.009 * n:
            assert rid not in got
    for rid, row in got.items():
        assert abs(row.est_receipts - exact[rid]) <= 0.001 * n
        assert abs(row.share - row.est_receipts / n) < 1e-12


def test_sampled_shares_within_bound(spark, tables_small):
    r = _receipts(spark, tables_small)
    got = sampling.sampled_size_share_by_country(r, seed=3).collect()
    again = sampling.sampled_size_share_by_country(r, seed=3).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    full = r.groupBy("country", order_size(items_count("total_cost")).alias("s")).count().collect()
    totals = {}
    for row in full:
        totals[row.country] = totals.get(row.country, 0) + row["count"]
    exact = {(row.country, row.s): row["count"] / totals[row.country] for row in full}
    for row in got:
        p, m = exact[(row.country, row.order_size)], row.country_sampled
        assert abs(row.share - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m
    total_sampled = sum(row.sampled for row in got)
    assert 0.07 * r.count() < total_sampled < 0.13 * r.count()


def test_stratified_sample_laws(spark, tables_odd):
    r = _receipts(spark, tables_odd)
    k = 50
    s = sampling.stratified_receipt_sample(r, k=k, seed=5)
    cols = [c for c in s.columns if c != "sample_rank"]
    assert s.select(*cols).exceptAll(r.select(*cols)).count() == 0
    per_id = {row.id: row["count"] for row in r.groupBy("id").count().collect()}
    got = {row.id: (row.n, row.lo, row.hi, row.d) for row in s.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.min("sample_rank").alias("lo"), F.max("sample_rank").alias("hi"),
        F.count_distinct("sample_rank").alias("d")).collect()}
    for rid, n in per_id.items():
        want = min(n, k)
        assert got[rid] == (want, 1, want, want)
    small = [rid for rid, n in per_id.items() if n <= k]
    assert s.where(F.col("id").isin(small)).select(*cols).exceptAll(r.where(F.col("id").isin(small)).select(*cols)).count() == 0
    again = sampling.stratified_receipt_sample(r, k=k, seed=5)
    assert s.exceptAll(again).count() == 0

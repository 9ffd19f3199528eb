"""Approximate aggregates and random samples of receipts.

The sketches are mergeable aggregation buffers, so they combine map-side like
a count and never gather a group's values in one place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotill.functions.orders import items_count, order_size

# log2 of the HyperLogLog register count: about 0.8% relative error, and exact
# while a sketch still holds its items as a list, far beyond 100 items.
HLL_LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10000
SAMPLE_COLUMNS = (
    "id", "receipt_id", "total_cost", "discount", "date_time", "franchise_id", "franchise_name",
    "restaurant_franchise_id", "country", "city", "lat", "lng",
)


def approx_distinct_receipts_by_city_day(receipts: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated distinct receipt ids per city and day from a HyperLogLog sketch per group."""
    r = receipts.where(F.col("date_time").isNotNull())
    return r.groupBy("country", "city", F.to_date("date_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", lg_config_k)).alias("distinct_receipts")
    )


def approx_cost_quantiles_by_franchise(receipts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt cost per franchise.

    Each value is one of the input costs and its rank is within ``n / accuracy``
    of the exact rank; ``n`` is exact.
    """
    c = F.col("total_cost")
    r = receipts.where(c.isNotNull() & ~F.isnan(c))
    q = F.percentile_approx("total_cost", [0.5, 0.9, 0.99], accuracy)
    out = r.groupBy("franchise_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("franchise_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_heavy_restaurants(receipts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Restaurants holding at least ``min_share`` of all receipts, with their counts and share.

    Counting per restaurant combines map-side, so it costs one pass and a
    shuffle of one row per restaurant per task; the counts are exact, which
    is within any error bound.  The total is a scalar subquery.
    """
    total = receipts.agg(F.count(F.lit(1))).scalar()
    counts = receipts.groupBy("id").agg(F.count(F.lit(1)).alias("est_receipts"))
    return counts.where(F.col("est_receipts") >= F.lit(min_share) * total).select(
        "id", "est_receipts", (F.col("est_receipts") / total).alias("share")
    )


def _row_draw(rows: DataFrame, seed: int) -> Column:
    """A pseudo-random number in [0, 1) per row that depends only on the seed and the row's place in its file.

    How the files are split into tasks does not matter.  Rows that do not come
    from files are told apart by their values.
    """
    try:
        rows.select("_metadata.row_index")
        place = [F.col("_metadata.file_path"), F.col("_metadata.row_index")]
    except AnalysisException:
        place = [F.col(name) for name in rows.columns]
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *place), 11) / F.lit(float(1 << 53))


def sampled_size_share_by_country(receipts: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Each country's order-size mix estimated from a Bernoulli sample of receipts.

    Every row enters the sample independently with probability ``fraction``;
    the same seed over the same input gives the same sample.
    """
    s = receipts.where(_row_draw(receipts, seed) < fraction).select("country", "total_cost")
    g = s.groupBy("country", order_size(items_count("total_cost")).alias("order_size")).agg(
        F.count(F.lit(1)).alias("sampled")
    )
    return g.withColumn("country_sampled", F.sum("sampled").over(Window.partitionBy("country"))).withColumn(
        "share", F.col("sampled") / F.col("country_sampled")
    )


def stratified_receipt_sample(receipts: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``k`` receipts per restaurant chosen uniformly without replacement.

    Rows are ranked by a seeded random key within their restaurant and the
    first ``k`` kept; Spark applies the limit per task before the shuffle, so
    the busiest restaurant sends at most ``k`` rows per task.
    """
    keyed = receipts.select(*SAMPLE_COLUMNS, _row_draw(receipts, seed).alias("__key"))
    order = Window.partitionBy("id").orderBy("__key")
    ranked = keyed.withColumn("sample_rank", F.row_number().over(order)).where(F.col("sample_rank") <= k)
    return ranked.select(*SAMPLE_COLUMNS, F.col("sample_rank").cast("int").alias("sample_rank"))


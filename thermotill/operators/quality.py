"""Data quality: validation with reasons, duplicate resolution and attribute drift.

Validation keeps every row and says why a row fails; deduplication resolves
repeated keys into one row and flags keys whose copies disagree.  Grouping by
whole rows first collapses exact copies map-side, so a block of copies holding
a large share of a table never reaches one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermotill.functions.orders import items_count, most_popular, order_size
from thermotill.functions.sqltext import items_sql, most_popular_sql, size_sql
from thermotill.operators.enrich import DEFAULT_YEAR, RECEIPT_COLUMNS, RESTAURANT_COLUMNS

# Streamed profile columns present only in rows that carry a receipt.
RECEIPT_DETAIL_COLUMNS = ("receipt_id", "total_cost", "discount", "real_total_cost", "items_count", "order_size")


def reasons(*checks: tuple[Column, str]) -> Column:
    """Array of the codes whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def with_reasons(df: DataFrame, checks: Sequence[tuple[Column, str]], column: str = "reasons") -> DataFrame:
    """Add the failed check codes and ``valid`` (no code failed)."""
    return df.withColumn(column, reasons(*checks)).withColumn("valid", F.size(column) == 0)


def receipt_checks(year: int = DEFAULT_YEAR) -> list[tuple[Column, str]]:
    """Checks a receipt must pass to take part in the order profile of ``year``."""
    t = F.col("date_time")
    in_year = (t >= F.expr(f"TIMESTAMP_NTZ '{year}-01-01 00:00:00'")) & (
        t < F.expr(f"TIMESTAMP_NTZ '{year + 1}-01-01 00:00:00'")
    )
    items = items_count("total_cost")
    return [
        (F.col("lat").isNull() | F.col("lng").isNull(), "null_coordinates"),
        (t.isNull(), "null_date"),
        (t.isNotNull() & ~in_year, "out_of_year"),
        (items.isNull() | (items <= 0), "erroneous_cost"),
    ]


def validate_receipts(receipts: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every receipt with all its columns, ``reasons`` and ``valid``."""
    return with_reasons(receipts.select(*RECEIPT_COLUMNS), receipt_checks(year))


def split_valid(checked: DataFrame, valid_path: str, quarantine_path: str, reasons_column: str = "reasons") -> None:
    """Write valid rows (without the check columns) and quarantined rows (with reasons) to two Parquet folders."""
    checked.where("valid").drop(reasons_column, "valid").write.mode("overwrite").parquet(valid_path)
    checked.where("NOT valid").drop("valid").write.mode("overwrite").parquet(quarantine_path)


def read_split(spark: SparkSession, valid_path: str, quarantine_path: str, reasons_column: str = "reasons") -> DataFrame:
    """Both outputs of ``split_valid`` as one table, with ``valid`` and the reasons (none for valid rows)."""
    bad = spark.read.parquet(quarantine_path)
    none = F.array().cast(bad.schema[reasons_column].dataType)
    good = spark.read.parquet(valid_path).withColumn(reasons_column, none)
    return good.withColumn("valid", F.lit(True)).unionByName(bad.withColumn("valid", F.lit(False)))


def resolve_versions(df: DataFrame, key: str, columns: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """One row per ``key``: rows, distinct versions, a conflict flag and the attribute values all versions share.

    A version is a distinct row over ``columns`` compared exactly, null equal
    to null.  An attribute is null where versions disagree on it.
    """
    versions = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__rows"))
    shared = []
    for a in attributes:
        agree = (F.count(a) == F.count(F.lit(1))) & (F.min(a) == F.max(a))
        shared.append(F.when(agree, F.max(a)).alias(a))
    out = versions.groupBy(key).agg(
        *shared,
        F.sum("__rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return out.withColumn("conflict", F.col("n_versions") > 1)


def restaurant_dedup(restaurants: DataFrame) -> DataFrame:
    """One row per restaurant id with the attributes its versions agree on."""
    attrs = [c for c in RESTAURANT_COLUMNS if c != "id"]
    out = resolve_versions(restaurants, "id", RESTAURANT_COLUMNS, attrs)
    return out.select("id", *attrs, "n_rows", "n_versions", "conflict")


def receipt_dedup(receipts: DataFrame) -> DataFrame:
    """One row per receipt id with the values its copies agree on; corrections show as conflicts."""
    attrs = ["id", "total_cost", "discount", "date_time"]
    out = resolve_versions(receipts, "receipt_id", RECEIPT_COLUMNS, attrs)
    return out.select("receipt_id", *attrs, "n_rows", "n_versions", "conflict")


def _attribute_values(df: DataFrame, attributes: Sequence[str], weight: str | None = None) -> DataFrame:
    """Unpivot ``attributes`` into (id, attribute, value) rows with values as canonical text.

    Numbers are rendered by Spark's number-to-text cast, which is one-to-one
    on values, so equal numbers give equal text; -0.0 is folded into 0.0 so
    that the comparison is numeric.
    """
    rendered = []
    for a in attributes:
        c = F.col(a)
        if isinstance(df.schema[a].dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        rendered.append(c.cast("string").alias(a))
    extra = [weight] if weight else []
    flat = df.select("id", *rendered, *extra)
    return flat.unpivot(["id", *extra], list(attributes), "attribute", "value")


def restaurant_attribute_drift(receipts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Restaurant attributes on receipts that no restaurant row of the same id carries.

    Receipts are counted per distinct restaurant version first (copies of the
    busiest restaurant collapse map-side), both sides are unpivoted into
    (id, attribute, value), and one null-safe anti-join finds the values the
    restaurant table lacks.  Ids missing from the restaurant table drift on
    every attribute.
    """
    attributes = [c for c in RESTAURANT_COLUMNS if c != "id"]
    versions = receipts.groupBy(*RESTAURANT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    seen = _attribute_values(versions, attributes, "n").groupBy("id", "attribute", "value").agg(
        F.sum("n").cast("bigint").alias("n_receipts")
    )
    known = _attribute_values(restaurants.select(*RESTAURANT_COLUMNS), attributes).distinct()
    known = known.select(F.col("id").alias("k_id"), F.col("attribute").alias("k_attr"), F.col("value").alias("k_value"))
    drift = seen.join(
        known,
        (seen["id"] == known["k_id"]) & (seen["attribute"] == known["k_attr"]) & seen["value"].eqNullSafe(known["k_value"]),
        "left_anti",
    )
    return drift.select("id", "attribute", "value", "n_receipts")


def feed_checks() -> list[tuple[Column, str]]:
    """Consistency checks of a streamed order-profile row against the profile's own rules."""
    expected = most_popular("tiny_orders", "small_orders", "medium_orders", "large_orders")
    cost, items, disc, real = (F.col(c) for c in ("total_cost", "items_count", "discount", "real_total_cost"))
    want_items = F.ceil(cost / F.lit(10.0))
    items_bad = cost.isNotNull() & items.isNotNull() & (F.isnan(cost) | (items.cast("double") != want_items.cast("double")))
    size_bad = items.isNotNull() & ~F.coalesce(F.col("order_size") == order_size(items), F.lit(False))
    want_real = cost - cost * disc
    cost_bad = (
        cost.isNotNull()
        & disc.isNotNull()
        & real.isNotNull()
        & (F.abs(real - want_real) > F.lit(1e-9) * F.greatest(F.abs(real), F.abs(want_real)))
    )
    return [
        (F.col("date").isNull(), "missing_date"),
        (F.col("avg_tmpr_c").isNull(), "missing_temperature"),
        (~F.coalesce(F.col("most_popular_order_type") == expected, F.lit(False)), "wrong_popular"),
        (items_bad, "items_mismatch"),
        (size_bad, "size_mismatch"),
        (cost_bad, "cost_mismatch"),
    ]


def short_row() -> Column:
    """True for a profile row from a 16-column file: its six receipt columns are all null."""
    cond = F.lit(True)
    for c in RECEIPT_DETAIL_COLUMNS:
        cond = cond & F.col(c).isNull()
    return cond


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every streamed profile row with all its columns, ``failures`` and ``valid``."""
    return with_reasons(feed, feed_checks(), "failures")


def feed_validation(checked: DataFrame) -> DataFrame:
    """Per checked profile row: ``id``, ``date``, ``receipt_id``, ``short``, ``failures`` and ``valid``."""
    return checked.select("id", "date", "receipt_id", short_row().alias("short"), "failures", "valid")


_ITEMS = items_sql("total_cost")

# Reference SQL (DuckDB) for receipt_quarantine over view ``receipts``.
RECEIPT_QUARANTINE_SQL = f"""
SELECT receipt_id, id, reasons, len(reasons) = 0 AS valid FROM (
  SELECT receipt_id, id, list_filter([
      CASE WHEN lat IS NULL OR lng IS NULL THEN 'null_coordinates' END,
      CASE WHEN date_time IS NULL THEN 'null_date' END,
      CASE WHEN date_time IS NOT NULL AND (date_time < TIMESTAMP '{DEFAULT_YEAR}-01-01' OR date_time >= TIMESTAMP '{DEFAULT_YEAR + 1}-01-01')
           THEN 'out_of_year' END,
      CASE WHEN {_ITEMS} IS NULL OR {_ITEMS} <= 0 THEN 'erroneous_cost' END], lambda x: x IS NOT NULL) AS reasons
  FROM receipts)
"""


def _dedup_sql(table: str, key: str, columns: Sequence[str], attrs: Sequence[str]) -> str:
    shared = ", ".join(
        f"CASE WHEN count(DISTINCT {a}) + max(CASE WHEN {a} IS NULL THEN 1 ELSE 0 END) = 1 THEN max({a}) END AS {a}"
        for a in attrs
    )
    cols = ", ".join(columns)
    return f"""
SELECT {key}, {shared}, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions, count(*) > 1 AS conflict
FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL) v GROUP BY {key}
"""


# Reference SQL (DuckDB) for restaurant_dedup over view ``restaurants``.
RESTAURANT_DEDUP_SQL = _dedup_sql("restaurants", "id", RESTAURANT_COLUMNS, RESTAURANT_COLUMNS[1:])

# Reference SQL (DuckDB) for receipt_dedup over view ``receipts``.
RECEIPT_DEDUP_SQL = _dedup_sql("receipts", "receipt_id", RECEIPT_COLUMNS, ("id", "total_cost", "discount", "date_time"))

_FEED_ITEMS = "ceil(total_cost / 10E0)"

# Reference SQL (DuckDB) for feed_validation over view ``profile_feed``.
FEED_VALIDATION_SQL = f"""
SELECT id, date, receipt_id,
       (receipt_id IS NULL AND total_cost IS NULL AND discount IS NULL AND real_total_cost IS NULL
        AND items_count IS NULL AND order_size IS NULL) AS short,
       failures, len(failures) = 0 AS valid FROM (
  SELECT *, list_filter([
      CASE WHEN date IS NULL THEN 'missing_date' END,
      CASE WHEN avg_tmpr_c IS NULL THEN 'missing_temperature' END,
      CASE WHEN coalesce(most_popular_order_type = {most_popular_sql('tiny_orders', 'small_orders', 'medium_orders', 'large_orders')}, false)
           THEN NULL ELSE 'wrong_popular' END,
      CASE WHEN total_cost IS NOT NULL AND items_count IS NOT NULL
                AND (isnan(total_cost) OR items_count <> {_FEED_ITEMS}) THEN 'items_mismatch' END,
      CASE WHEN items_count IS NOT NULL AND NOT coalesce(order_size = {size_sql('items_count')}, false)
           THEN 'size_mismatch' END,
      CASE WHEN total_cost IS NOT NULL AND discount IS NOT NULL AND real_total_cost IS NOT NULL
                AND abs(real_total_cost - (total_cost - total_cost * discount))
                    > 1e-9 * greatest(abs(real_total_cost), abs(total_cost - total_cost * discount))
           THEN 'cost_mismatch' END], lambda x: x IS NOT NULL) AS failures
  FROM profile_feed)
"""

# Reference SQL (DuckDB) for restaurant_attribute_drift over views ``receipts`` and ``restaurants``.
RESTAURANT_ATTRIBUTE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"""SELECT r.id, '{a}' AS attribute, CAST(r.{a} AS VARCHAR) AS value, count(*) AS n_receipts
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM restaurants s WHERE s.id = r.id AND s.{a} IS NOT DISTINCT FROM r.{a})
GROUP BY r.id, r.{a}"""
    for a in RESTAURANT_COLUMNS[1:]
)

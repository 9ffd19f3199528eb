"""Declared schemas of the inputs and of the streamed order-profile rows."""

from __future__ import annotations

from pyspark.sql import types as T

RESTAURANT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("franchise_id", T.LongType()),
        T.StructField("franchise_name", T.StringType()),
        T.StructField("restaurant_franchise_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    RESTAURANT_SCHEMA.fields
    + [
        T.StructField("receipt_id", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("date_time", T.TimestampNTZType()),
    ]
)

RECEIPT_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("receipt_id", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("wthr_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# The order profile as the batch job writes it (16 columns) ...
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("franchise_id", T.StringType()),
        T.StructField("franchise_name", T.StringType()),
        T.StructField("restaurant_franchise_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("avg_tmpr_c", T.DoubleType()),
        T.StructField("erroneous_orders_data", T.LongType()),
        T.StructField("tiny_orders", T.LongType()),
        T.StructField("small_orders", T.LongType()),
        T.StructField("medium_orders", T.LongType()),
        T.StructField("large_orders", T.LongType()),
        T.StructField("most_popular_order_type", T.StringType()),
    ]
)

# ... and the 22 columns the promotion stream reads, bound by position.  Rows
# from 16-column files get the six receipt columns as null.
PROFILE_FEED_SCHEMA = T.StructType(
    PROFILE_SCHEMA.fields
    + [
        T.StructField("receipt_id", T.StringType()),
        T.StructField("total_cost", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("real_total_cost", T.DoubleType()),
        T.StructField("items_count", T.IntegerType()),
        T.StructField("order_size", T.StringType()),
    ]
)

PROMO_OUTPUT_SCHEMA = T.StructType(PROFILE_FEED_SCHEMA.fields + [T.StructField("promo_cold_drinks", T.BooleanType())])

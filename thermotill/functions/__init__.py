"""Column expressions shared by the operators, built only from Spark built-ins."""

from thermotill.functions.geo import (
    EARTH_RADIUS_KM,
    GEOHASH_ALPHABET,
    geohash,
    geohash_from_indexes,
    geohash_indexes,
    haversine_km,
    snap,
)
from thermotill.functions.orders import (
    ORDER_SIZES,
    items_count,
    most_popular,
    order_size,
    real_total_cost,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "GEOHASH_ALPHABET",
    "ORDER_SIZES",
    "geohash",
    "geohash_from_indexes",
    "geohash_indexes",
    "haversine_km",
    "items_count",
    "most_popular",
    "order_size",
    "real_total_cost",
    "snap",
]

"""Spatial column expressions.

Everything here is a plain Spark ``Column`` so that it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard base-32 geohash alphabet: digits, then lower-case letters without a, i, l and o.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Mean Earth radius used for great-circle distances.
EARTH_RADIUS_KM = 6371.0

MAX_GEOHASH_PRECISION = 12


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snap(value: str | Column, places: int = 2) -> Column:
    """Round a coordinate to ``places`` decimals with ties toward +infinity.

    ``x = v * 10^places`` is rounded as ``floor(x) + (x - floor(x) >= 0.5)``,
    the rule of ``Math.round``: -87.625 gives -87.62 and 1.005 gives 1.0, where
    Spark's ``round`` gives -87.63 and 1.01.  NaN gives 0.0 and null stays null.
    The result is used as a join key, so both sides must go through this.
    """
    if places < 0:
        raise ValueError(f"places must be >= 0, got {places}")
    scale = F.lit(float(10**places))
    v = _col(value).cast("double")
    x = v * scale
    low = F.floor(x).cast("double")
    up = F.when(x - low >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(F.isnan(v), F.lit(0.0)).otherwise((low + up) / scale)


def _axis_index(value: Column, bound: float, bits: int) -> Column:
    """Index of the geohash interval holding ``value`` after ``bits`` bisections.

    Equal to bisecting ``[-bound, bound]`` with the midpoint going to the upper
    half: values beyond the range saturate and NaN acts as the lower bound.
    Division can round up across an interval edge, so the index is stepped back
    when the value lies below the lower edge it claims.
    """
    cells = 1 << bits
    width = 2.0 * bound / cells
    v = value.cast("double")
    clamped = F.when(F.isnan(v), F.lit(-bound)).otherwise(
        F.least(F.greatest(v, F.lit(-bound)), F.lit(bound))
    )
    raw = F.least(F.floor((clamped + F.lit(bound)) / F.lit(width)), F.lit(cells - 1))
    return F.when(clamped < raw.cast("double") * F.lit(width) - F.lit(bound), raw - 1).otherwise(raw)


def _check_precision(precision: int) -> None:
    if not 1 <= precision <= MAX_GEOHASH_PRECISION:
        raise ValueError(f"geohash precision must be 1..{MAX_GEOHASH_PRECISION}, got {precision}")


def geohash_bits(precision: int) -> tuple[int, int]:
    """Bits of longitude and latitude in a geohash of ``precision`` characters."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def geohash_indexes(lat: str | Column, lng: str | Column, precision: int) -> tuple[Column, Column]:
    """Longitude and latitude cell indexes of the geohash grid at ``precision``.

    Both are null when either coordinate is null.
    """
    _check_precision(precision)
    lat, lng = _col(lat), _col(lng)
    lng_bits, lat_bits = geohash_bits(precision)
    missing = lat.isNull() | lng.isNull()
    lng_idx = F.when(~missing, _axis_index(lng, 180.0, lng_bits))
    lat_idx = F.when(~missing, _axis_index(lat, 90.0, lat_bits))
    return lng_idx, lat_idx


def geohash_from_indexes(lng_idx: str | Column, lat_idx: str | Column, precision: int) -> Column:
    """Geohash text of a grid cell given by its longitude and latitude indexes.

    Bits alternate starting with longitude; each character carries five bits.
    """
    _check_precision(precision)
    lng_idx, lat_idx = _col(lng_idx), _col(lat_idx)
    lng_bits, lat_bits = geohash_bits(precision)
    chars = []
    for c in range(precision):
        value = None
        for j in range(5):
            pos = 5 * c + j
            k = pos // 2
            if pos % 2 == 0:
                bit = F.shiftright(lng_idx, lng_bits - 1 - k).bitwiseAND(F.lit(1))
            else:
                bit = F.shiftright(lat_idx, lat_bits - 1 - k).bitwiseAND(F.lit(1))
            term = bit * F.lit(1 << (4 - j))
            value = term if value is None else value + term
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (value + F.lit(1)).cast("int"), F.lit(1)))
    return F.when(lng_idx.isNotNull() & lat_idx.isNotNull(), F.concat(*chars))


def with_geohash(
    df: DataFrame, precision: int = 4, lat: str = "lat", lng: str = "lng", out: str = "geohash"
) -> DataFrame:
    """Add the geohash of each row at ``precision`` characters; null when a coordinate is null.

    The computation is staged through projections (clamped value, raw index,
    index, text) so that each intermediate is computed once per row; one
    nested expression would repeat the index in every bit and outgrow the
    generated-code size limit.
    """
    _check_precision(precision)
    lng_bits, lat_bits = geohash_bits(precision)
    tmp = {name: f"__{out}_{name}" for name in ("lng_c", "lat_c", "lng_r", "lat_r", "lng_i", "lat_i")}
    missing = F.col(lat).isNull() | F.col(lng).isNull()
    steps = []
    for axis, column, bound, bits in (("lng", lng, 180.0, lng_bits), ("lat", lat, 90.0, lat_bits)):
        cells = 1 << bits
        width = 2.0 * bound / cells
        v = F.col(column).cast("double")
        clamped = F.when(F.isnan(v), F.lit(-bound)).otherwise(F.least(F.greatest(v, F.lit(-bound)), F.lit(bound)))
        c, r, i = tmp[f"{axis}_c"], tmp[f"{axis}_r"], tmp[f"{axis}_i"]
        raw = F.least(F.floor((F.col(c) + F.lit(bound)) / F.lit(width)), F.lit(cells - 1))
        index = F.when(~missing, F.when(F.col(c) < F.col(r).cast("double") * F.lit(width) - F.lit(bound), F.col(r) - 1).otherwise(F.col(r)))
        steps.append((c, clamped, r, raw, i, index))
    df = df.withColumns({s[0]: s[1] for s in steps})
    df = df.withColumns({s[2]: s[3] for s in steps})
    df = df.withColumns({s[4]: s[5] for s in steps})
    df = df.withColumn(out, geohash_from_indexes(tmp["lng_i"], tmp["lat_i"], precision))
    return df.drop(*tmp.values())


def geohash(lat: str | Column, lng: str | Column, precision: int = 4) -> Column:
    """Geohash of a point at ``precision`` characters (1..12); null if a coordinate is null."""
    lng_idx, lat_idx = geohash_indexes(lat, lng, precision)
    return geohash_from_indexes(lng_idx, lat_idx, precision)


def haversine_km(lat1: str | Column, lng1: str | Column, lat2: str | Column, lng2: str | Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    lat1, lng1, lat2, lng2 = map(_col, (lat1, lng1, lat2, lng2))
    half_dlat = F.radians(lat2 - lat1) / 2.0
    half_dlng = F.radians(lng2 - lng1) / 2.0
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_dlng), 2
    )
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))

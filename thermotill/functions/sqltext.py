"""The column expressions of ``geo`` and ``orders`` written as SQL text.

Spark uses this text for the session SQL functions; the same text, in the
``duckdb`` dialect, states the reference queries the tests compare against.
Doubles are written as ``0.5E0`` because ``0.5`` is a decimal in both dialects.
"""

from __future__ import annotations

from thermotill.functions.geo import EARTH_RADIUS_KM, GEOHASH_ALPHABET, geohash_bits

DIALECTS = ("spark", "duckdb")


def snap_sql(v: str, places: int = 2) -> str:
    """SQL for :func:`thermotill.functions.geo.snap`."""
    scale = f"{10**places}E0"
    x = f"(({v}) * {scale})"
    low = f"CAST(floor({x}) AS DOUBLE)"
    return (
        f"(CASE WHEN isnan({v}) THEN 0E0 "
        f"ELSE ({low} + CASE WHEN {x} - {low} >= 0.5E0 THEN 1E0 ELSE 0E0 END) / {scale} END)"
    )


def items_sql(cost: str, unit_cost: float = 10.0) -> str:
    """SQL for :func:`thermotill.functions.orders.items_count`."""
    q = f"(({cost}) / {float(unit_cost)!r}E0)".replace(".0E0", "E0")
    return (
        f"(CASE WHEN isnan({q}) OR {q} > 2147483647E0 OR {q} <= -2147483649E0 THEN NULL "
        f"ELSE CAST(ceil({q}) AS INT) END)"
    )


def size_sql(n: str) -> str:
    """SQL for :func:`thermotill.functions.orders.order_size`."""
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({n}) <= 0 THEN 'Erroneous' WHEN ({n}) = 1 THEN 'Tiny' "
        f"WHEN ({n}) <= 3 THEN 'Small' WHEN ({n}) <= 10 THEN 'Medium' ELSE 'Large' END)"
    )


def cost_size_sql(cost: str) -> str:
    """Order size straight from a cost column."""
    return size_sql(items_sql(cost))


def most_popular_sql(tiny: str, small: str, medium: str, large: str) -> str:
    """SQL for :func:`thermotill.functions.orders.most_popular`."""
    top = f"greatest({tiny}, {small}, {medium}, {large})"
    return (
        f"(CASE WHEN ({tiny}) IS NULL OR ({small}) IS NULL OR ({medium}) IS NULL OR ({large}) IS NULL "
        f"THEN NULL WHEN ({tiny}) = {top} THEN 'Tiny' WHEN ({small}) = {top} THEN 'Small' "
        f"WHEN ({medium}) = {top} THEN 'Medium' ELSE 'Large' END)"
    )


def _shift(idx: str, k: int, dialect: str) -> str:
    if dialect == "spark":
        return f"(shiftright({idx}, {k}) & 1)"
    return f"(({idx} >> {k}) & 1)"


def _double(x: float) -> str:
    """A double literal that both dialects read as DOUBLE."""
    text = repr(float(x))
    return text if "e" in text or "E" in text else f"{text}E0"


def _axis_index_sql(v: str, bound: float, bits: int) -> str:
    cells = 1 << bits
    width = _double(2.0 * bound / cells)
    b = f"{bound!r}E0".replace(".0E0", "E0")
    clamped = f"(CASE WHEN isnan({v}) THEN -{b} WHEN ({v}) < -{b} THEN -{b} WHEN ({v}) > {b} THEN {b} ELSE ({v}) END)"
    raw = f"least(CAST(floor(({clamped} + {b}) / {width}) AS BIGINT), {cells - 1})"
    return f"(CASE WHEN {clamped} < CAST({raw} AS DOUBLE) * {width} - {b} THEN {raw} - 1 ELSE {raw} END)"


def geohash_index_sql(lat: str, lng: str, precision: int) -> tuple[str, str]:
    """SQL for the longitude and latitude grid indexes of a geohash."""
    lng_bits, lat_bits = geohash_bits(precision)
    return _axis_index_sql(lng, 180.0, lng_bits), _axis_index_sql(lat, 90.0, lat_bits)


def geohash_from_index_sql(lng_idx: str, lat_idx: str, precision: int, dialect: str = "spark") -> str:
    """SQL for the geohash text of grid indexes; the caller handles nulls."""
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}")
    lng_bits, lat_bits = geohash_bits(precision)
    chars = []
    for c in range(precision):
        terms = []
        for j in range(5):
            pos = 5 * c + j
            k = pos // 2
            if pos % 2 == 0:
                bit = _shift(lng_idx, lng_bits - 1 - k, dialect)
            else:
                bit = _shift(lat_idx, lat_bits - 1 - k, dialect)
            terms.append(f"{bit} * {1 << (4 - j)}")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST({' + '.join(terms)} + 1 AS INT), 1)")
    return f"concat({', '.join(chars)})"


def geohash_sql(lat: str, lng: str, precision: int = 4, dialect: str = "spark") -> str:
    """SQL for :func:`thermotill.functions.geo.geohash`."""
    lng_idx, lat_idx = geohash_index_sql(lat, lng, precision)
    body = geohash_from_index_sql(lng_idx, lat_idx, precision, dialect)
    return f"(CASE WHEN ({lat}) IS NULL OR ({lng}) IS NULL THEN NULL ELSE {body} END)"


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """SQL for :func:`thermotill.functions.geo.haversine_km`."""
    a = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2E0), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians(({lng2}) - ({lng1})) / 2E0), 2)"
    )
    return f"({2.0 * EARTH_RADIUS_KM!r}E0 * asin(sqrt(least({a}, 1E0))))".replace(".0E0", "E0")


def in_year_sql(column: str, year: int, kind: str = "timestamp") -> str:
    """Half-open range test for one calendar year on a date or timestamp column."""
    if kind == "date":
        return f"({column} >= DATE '{year}-01-01' AND {column} < DATE '{year + 1}-01-01')"
    return f"({column} >= TIMESTAMP '{year}-01-01 00:00:00' AND {column} < TIMESTAMP '{year + 1}-01-01 00:00:00')"

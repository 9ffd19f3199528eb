"""Receipt-level order metrics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order size classes, in the order used for ties (Erroneous never wins a tie).
ORDER_SIZES = ("Erroneous", "Tiny", "Small", "Medium", "Large")

INT_MAX = 2147483647
INT_MIN = -2147483648


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def items_count(total_cost: str | Column, unit_cost: float = 10.0) -> Column:
    """Estimated items, ``ceil(total_cost / unit_cost)`` as INT.

    Null when the cost is null or NaN or the result lies outside the INT range,
    so that overflow reads as an erroneous order under ANSI mode or not.
    """
    q = _col(total_cost).cast("double") / F.lit(float(unit_cost))
    in_range = (q <= F.lit(float(INT_MAX))) & (q > F.lit(float(INT_MIN) - 1.0))
    return F.when(~F.isnan(q) & in_range, F.ceil(q).cast("int"))


def order_size(items: str | Column) -> Column:
    """Size class of an item count: null or <= 0 Erroneous, 1 Tiny, 2-3 Small, 4-10 Medium, else Large."""
    n = _col(items)
    return (
        F.when(n.isNull() | (n <= 0), F.lit("Erroneous"))
        .when(n == 1, F.lit("Tiny"))
        .when(n <= 3, F.lit("Small"))
        .when(n <= 10, F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )


def real_total_cost(total_cost: str | Column, discount: str | Column) -> Column:
    """Cost after discount, ``cost - cost * discount``; null if either is null.

    The discount is a fraction and is not range-checked.  The form is kept as
    written because ``cost * (1 - discount)`` can differ in the last bit.
    """
    c = _col(total_cost)
    return c - c * _col(discount)


def most_popular(tiny: str | Column, small: str | Column, medium: str | Column, large: str | Column) -> Column:
    """Name of the largest of four size counts; ties prefer Tiny, then Small, Medium, Large.

    Null when any count is null, so a malformed row never gets a label.
    """
    t, s, m, lg = map(_col, (tiny, small, medium, large))
    top = F.greatest(t, s, m, lg)
    label = (
        F.when(t == top, F.lit("Tiny"))
        .when(s == top, F.lit("Small"))
        .when(m == top, F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )
    return F.when(t.isNotNull() & s.isNotNull() & m.isNotNull() & lg.isNotNull(), label)

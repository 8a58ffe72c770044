"""Shared column expressions.

These keep the arithmetic identical across operators: elapsed whole days,
half-to-even rounding, score buckets from exact ranks, min-max scaling and
exact money sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
# Money is summed in integer millionths of a unit, so totals are exact and do
# not depend on the order in which partitions are combined.
MONEY_SCALE = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from ``start`` to ``end`` in whole days, floored.

    Unlike ``datediff`` this counts 24-hour periods, not midnights, and unlike
    ``timestampdiff(DAY, ...)`` it floors negative spans instead of truncating.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def ts_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime.

    ``F.lit(datetime)`` builds a time-zone-aware timestamp from the Python
    process's local zone, which shifts when compared with naive columns under
    a different session zone; going through the text keeps the wall-clock
    value exactly."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def round_half_even(x: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even, on its binary value."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def nan_to_null(x: str | Column) -> Column:
    c = col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(nan_to_null(field.name).cast(field.dataType).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def fixed_point(x: str | Column) -> Column:
    """A value in whole millionths, as a decimal wide enough for sums of 10^20."""
    return F.round(col(x) * F.lit(float(MONEY_SCALE))).cast("decimal(28,0)")


def money_sum(x: str | Column) -> Column:
    """Exact, order-independent sum of a money column, as a double.

    Values are rounded to millionths and summed as decimals; a group with no
    non-null value sums to null, like ``sum``.
    """
    return (F.sum(fixed_point(x)).cast("double") / F.lit(float(MONEY_SCALE))).cast("double")


def half_even_div(q: Column, d: Column) -> Column:
    """Whole ``q / d`` for a positive whole ``d``, rounded half to even, exactly."""
    q, d = q.cast("decimal(38,0)"), d.cast("decimal(28,0)")
    r = F.pmod(q, d)
    base = ((q - r) / d).cast("decimal(38,0)")
    odd = F.pmod(base, F.lit(2).cast("decimal(1,0)")) == 1
    return base + F.when((r * 2 > d) | ((r * 2 == d) & odd), F.lit(1)).otherwise(F.lit(0)).cast("decimal(1,0)")


def rounded_sum(x: str | Column, digits: int) -> Column:
    """Aggregate: the sum of ``x`` (to 6 decimals) rounded half to even to
    ``digits`` decimals, exactly; a true tie such as 0.125 goes to 0.12."""
    q = F.sum(fixed_point(x))
    return half_even_div(q, F.lit(10 ** (6 - digits))).cast("double") / F.lit(float(10 ** digits))


def rounded_avg(x: str | Column, digits: int) -> Column:
    """Aggregate: the mean of the non-null ``x`` (to 6 decimals) rounded half
    to even to ``digits`` decimals, exactly; null when there are none."""
    q, n = F.sum(fixed_point(x)), F.count(col(x))
    mean = half_even_div(q, n * F.lit(10 ** (6 - digits))).cast("double") / F.lit(float(10 ** digits))
    return F.when(n > 0, mean).cast("double")


def safe_ratio(num: str | Column, den: str | Column, when_zero: Column | float | None = 0.0) -> Column:
    """``num / den``, or ``when_zero`` when the denominator is 0 or null."""
    zero = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    return F.coalesce(F.try_divide(col(num), col(den)).cast("double"), zero)


def score_bucket(rank: str | Column, n: str | Column, buckets: int) -> Column:
    """Equal-count bucket 1..``buckets`` of a unique 1-based rank among ``n``.

    Matches cutting the ranks into equal-frequency quantile bins: bucket =
    max(1, floor(((rank - 1) * q + n - 2) / (n - 1))), and 1 when n = 1.
    ``ntile`` distributes remainders differently and is not used.
    """
    r, total = col(rank).cast("long"), col(n).cast("long")
    raw = F.floor(((r - 1) * buckets + total - 2) / F.greatest(total - 1, F.lit(1)))
    return F.when(total <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def min_max(x: str | Column, lo: str | Column, hi: str | Column, constant: float = 0.5) -> Column:
    """(x - lo) / (hi - lo), or ``constant`` when hi = lo."""
    c, a, b = col(x), col(lo), col(hi)
    return F.when(b == a, F.lit(constant)).otherwise((c - a) / (b - a)).cast("double")


def literal_map(mapping: Mapping[str, float]) -> Column:
    """A literal string-to-double map column, for exact-text lookups."""
    items: list[Column] = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(float(value))])
    return F.create_map(*items)


def lookup(mapping: Mapping[str, float], key: str | Column, default: float) -> Column:
    """Exact-text lookup in a literal map, ``default`` when absent or null."""
    return F.coalesce(F.try_element_at(literal_map(mapping), col(key)), F.lit(float(default)))


def season_of(ts: str | Column, seasons: Iterable[tuple[str, Iterable[int]]], unknown: str = "UNKNOWN") -> Column:
    """Season name from the month; when months overlap the last season wins."""
    month = F.month(col(ts))
    expr: Column | None = None
    for name, months in reversed(list(seasons)):
        cond = month.isin([int(m) for m in months])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(unknown)) if expr is not None else F.lit(unknown)


def flag(x: str | Column) -> Column:
    """A boolean flag with null read as false."""
    return F.coalesce(col(x).cast("boolean"), F.lit(False))

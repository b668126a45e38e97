"""Numeric, time and join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_text(col: Column | str, digits: int) -> Column:
    """Fixed-point text of a double with ``digits`` decimals and no grouping commas.

    ``format_number`` rounds the exact binary value half-even, as Python's
    ``f"{x:.{d}f}"`` and ``round`` do; Spark's ``round``/``bround`` round the
    shortest decimal text instead and disagree on values such as 2.675.
    """
    return F.regexp_replace(F.format_number(F.col(col) if isinstance(col, str) else col, digits), ",", "")


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, half-even on its exact binary value."""
    return fixed_text(col, digits).cast("double")


def shortest_decimal_text(col: Column | str, max_digits: int = 2) -> Column:
    """Shortest decimal text (at least one decimal) that reads back as the same double.

    Meant for values already rounded to at most ``max_digits`` decimals, such as
    shares in percent: 21.06 -> '21.06', 21.1 -> '21.1', 20.0 -> '20.0'.
    """
    c = F.col(col) if isinstance(col, str) else col
    out = fixed_text(c, max_digits)
    for d in range(max_digits - 1, 0, -1):
        cand = fixed_text(c, d)
        out = F.when(cand.cast("double") == c, cand).otherwise(out)
    return F.when(c.isNotNull(), out)


# Doubles are summed as whole numbers of these units; each holds 56 bits of a value.
_UNITS = (2.0**56, 1.0, 2.0**-56, 2.0**-112)
_BASE = 1 << 56


def exact_sum(col: Column | str) -> Column:
    """Exact sum of the stored doubles, rounded once to the nearest one; null and NaN are skipped.

    A plain ``sum`` rounds after every addition, so it depends on the order of rows. Here each
    value is cut into whole numbers of four units, from 2**56 down to 2**-112. These are added
    as decimals, then carried, and the total is rounded once, as ``math.fsum`` does. Bits below
    the last unit are dropped. Values of 2**84 and more are added as doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    huge = F.abs(c) >= F.lit(2.0**84)
    rest, sums = F.when(~huge & ~F.isnan(c), c), []
    for unit in _UNITS:
        whole = (rest / F.lit(unit)).cast("long")
        sums.append(F.coalesce(F.sum(whole.cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)"))
        rest = rest - whole * F.lit(unit)
    large = F.sum(F.when(huge & ~F.isnan(c), c))
    return F.when(F.count(F.when(~F.isnan(c), c)) > 0, _rounded_once(sums) + F.coalesce(large, F.lit(0.0)))


def _carried(sums: Column) -> Column:
    """The same total with all but the first number from 0 to below the base."""
    base = F.lit(_BASE).cast("decimal(38,0)")

    def carry(done: Column, x: Column) -> Column:
        total = (x + done["up"]).cast("decimal(38,0)")
        digit = F.pmod(total, base).cast("decimal(38,0)")
        up = ((total - digit) / base).cast("decimal(38,0)")
        return F.struct(up.alias("up"), F.concat(F.array(digit), done["digits"]).alias("digits"))

    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("up"), F.array().cast("array<decimal(38,0)>").alias("digits"))
    lower = F.aggregate(F.reverse(F.slice(sums, 2, len(_UNITS) - 1)), start, carry)
    return F.transform(F.array(lower), lambda x: F.concat(F.array((sums[0] + x["up"]).cast("decimal(38,0)")), x["digits"]))[0]


def _rounded_once(sums: list[Column]) -> Column:
    """The nearest double to a total given in ``_UNITS``."""

    def leading(digits: Column, k: int) -> Column:
        """The total from its first two numbers, the ``k``-th and the next; a last bit tells that something follows them."""
        follows = F.exists(F.slice(digits, k + 3, len(_UNITS)), lambda x: x > 0).cast("int")
        both = digits[k] * F.lit(2 * _BASE).cast("decimal(18,0)") + digits[k + 1] * 2 + follows
        return both.cast("decimal(38,0)").cast("double") * F.lit(_UNITS[k + 1] / 2)

    def nearest(digits: Column) -> Column:
        return F.when(digits[0] > 0, leading(digits, 0)).when(digits[1] > 0, leading(digits, 1)).otherwise(leading(digits, 2))

    def signed(digits: Column) -> Column:
        turned = _carried(F.transform(digits, lambda x: (-x).cast("decimal(38,0)")))
        return F.when(digits[0] < 0, -nearest(turned)).otherwise(nearest(digits))

    return F.transform(F.array(_carried(F.array(*sums))), signed)[0]


def exact_mean(col: Column | str) -> Column:
    """:func:`exact_sum` divided by the number of values that are neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return exact_sum(c) / F.count(F.when(~F.isnan(c), c))


def micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column (exact, unlike unix_timestamp)."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, to the microsecond."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def week_start(ts: Column | str) -> Column:
    """Monday of the UTC date of a timestamp (the session time zone must be UTC)."""
    return F.to_date(F.date_trunc("week", F.col(ts) if isinstance(ts, str) else ts))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null, keeping one copy of each key.

    A null gender or age range is a bucket of its own, so bucket joins must not
    drop it. Spark plans ``<=>`` keys as ordinary hash/sort-merge join keys.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"join_null_safe supports inner, left, left_semi and left_anti, not {how}")
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])

"""Arithmetic whose result must not depend on row order, time zone or ANSI mode."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_GRID = 2.0**16


def stable_sum(value: Column) -> Column:
    """Sum doubles independently of row order. Returns 0 for empty input.

    Each value is split into a multiple of 1 / `SUM_GRID` and a small residual. The multiples sum
    exactly below 2^37, and the residuals' rounding error is far below the total's least significant bit.
    Unlike a decimal sum, this cannot overflow and keeps primitive aggregation buffers.
    """
    quantized = F.rint(value * SUM_GRID) / SUM_GRID
    residual = F.nanvl(value - quantized, F.lit(0.0))
    return F.coalesce(F.sum(quantized) + F.sum(residual), F.lit(0.0))


def stable_mean(value: Column) -> Column:
    """Compute the mean using `stable_sum`. Returns null for empty input."""
    return F.try_divide(stable_sum(value), F.count(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum integers. Returns 0 for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value to `[lower, upper]`, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, matching NumPy and pandas, and normalize -0.0 to 0.0."""
    factor = 10.0**decimals
    return F.rint(value * factor) / factor + 0.0


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed 24-hour days, rounded down: 36 hours is 1 day and -36 hours is -2."""
    truncated_days = F.extract(F.lit("DAY"), end - start)
    return truncated_days - (end - start < F.make_dt_interval(truncated_days)).cast(
        "bigint"
    )


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal without time zone conversion."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")

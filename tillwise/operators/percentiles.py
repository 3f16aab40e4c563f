"""Exact percentiles for groups of any size.

Spark's exact `percentile` collects all distinct values of a group in one task. Clamping the values
to bounds around the target rank preserves the result while greatly reducing cardinality, so a
quantile sketch estimates those bounds first. With a sketch accuracy near sqrt(n), both the sketch and
the bounded range hold O(sqrt(n)) values: about 100,000 for a billion customers.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.frames import broadcast_if_small
from tillwise.functions.numeric import clamp

# Groups up to this size are no larger than a bounded range, so they need no clamping.
UNBRACKETED_VALUES = 20_000
# Half-width of the bounded range, in multiples of the sketch's guaranteed rank error.
BRACKET_ERRORS = 4


def exact_percentiles(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    quantiles: Sequence[float],
    largest: int,
) -> DataFrame:
    """Return the `row_count` and an array of interpolated percentiles per column for each non-null `key`.

    `largest` is an upper bound on the rows per key. It sizes the sketch and never changes the result.
    """
    values = df.select(key, *(F.col(name).cast("double") for name in columns))
    if largest <= UNBRACKETED_VALUES:
        agg_exprs = [F.percentile(name, quantiles).alias(name) for name in columns]
    else:
        bounds = _estimate_percentile_bounds(
            values, key, columns, quantiles, accuracy=3 * math.isqrt(largest)
        )
        values = values.join(broadcast_if_small(bounds), key)
        agg_exprs = [
            _percentiles_within_bounds(name, quantiles).alias(name) for name in columns
        ]
    return values.groupBy(key).agg(F.count("*").alias("row_count"), *agg_exprs)


def _estimate_percentile_bounds(
    values: DataFrame,
    key: str,
    columns: Sequence[str],
    quantiles: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Estimate lower and upper bounds for each quantile, or null if the group is too small for the error margin."""
    margin = BRACKET_ERRORS / accuracy
    bounds = [
        bound
        for quantile in quantiles
        for bound in (max(0.0, quantile - margin), min(1.0, quantile + margin))
    ]
    return values.groupBy(key).agg(
        *(
            F.when(
                F.count(name) > accuracy, F.percentile_approx(name, bounds, accuracy)
            ).alias(f"{name}_bracket")
            for name in columns
        )
    )


def _percentiles_within_bounds(name: str, quantiles: Sequence[float]) -> Column:
    bounds = F.col(f"{name}_bracket")
    return F.array(
        *(
            F.percentile(
                clamp(F.col(name), bounds[2 * index], bounds[2 * index + 1]), quantile
            )
            for index, quantile in enumerate(quantiles)
        )
    )

"""Clip, log-transform and standardize features so that outliers and units do not dominate distances."""

import math
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import NotEnoughDataError
from tillwise.functions.frames import create_local_df
from tillwise.functions.numeric import clamp, safe_divide, round_half_even, stable_mean
from tillwise.functions.vectors import vector_literal
from tillwise.operators.features import CustomerFeatures
from tillwise.operators.percentiles import exact_percentiles
from tillwise.operators.points import CustomerVectors
from tillwise.schema import FEATURES, require_columns
from tillwise.sources.workspace import materialize

CLIP_QUANTILES = (0.01, 0.99)
LOG_SKEW_THRESHOLD = 1.0
# Bounds within this relative tolerance differ only by floating-point noise.
CONSTANT_RANGE_TOLERANCE = 1e-12
SKETCH_ACCURACY = 10_000
# Drift checks round values to this many decimals before comparing them with the bounds.
DRIFT_DECIMALS = 6


@dataclass(frozen=True)
class FeatureScale:
    """Scaling parameters for one feature. `skew` explains `use_log` and is not needed for scoring."""

    feature: str
    feature_no: int
    lower_bound: float
    upper_bound: float
    skew: float | None
    use_log: bool
    mean_value: float
    scale_value: float


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters and the reference date used to compute recency at fit time."""

    scales: tuple[FeatureScale, ...]
    reference_date: datetime

    @property
    def features(self) -> list[str]:
        """The feature names in vector order."""
        return [scale.feature for scale in self.scales]

    def parameter(self, name: str) -> Column:
        """Return the numeric `FeatureScale` field `name` for all features as a vector literal."""
        return vector_literal(getattr(scale, name) for scale in self.scales)

    def with_vector(self, features: DataFrame) -> DataFrame:
        """Add a `vector` of clipped, log-transformed and standardized values, leaving the feature columns unchanged."""
        require_columns(features, self.features, "feature table")

        def scale_feature(value: Column, index: Column) -> Column:
            lower, upper, use_log, mean, scale = (
                self.parameter(name)[index]
                for name in (
                    "lower_bound",
                    "upper_bound",
                    "use_log",
                    "mean_value",
                    "scale_value",
                )
            )
            clamped = clamp(value, lower, upper)
            return (
                F.when(use_log == 1, F.log1p(clamped)).otherwise(clamped) - mean
            ) / scale

        return features.withColumn(
            "vector", F.transform(F.array(*self.features), scale_feature)
        )

    def transform(self, features: DataFrame) -> DataFrame:
        """Replace each feature with its scaled value."""
        scaled_columns = {
            name: F.col("vector")[index] for index, name in enumerate(self.features)
        }
        return self.with_vector(features).withColumns(scaled_columns).drop("vector")

    def points(self, features: CustomerFeatures) -> CustomerVectors:
        """Return the scaled customer vectors, materialized for reuse across clustering passes."""
        return CustomerVectors(
            materialize(
                self.with_vector(features.table).select("customer_id", "vector")
            ),
            features.customers,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per feature."""
        return create_local_df(
            spark,
            [(*astuple(scale), self.reference_date) for scale in self.scales],
            "feature string, feature_no bigint, lower_bound double, upper_bound double, skew double, "
            "use_log boolean, mean_value double, scale_value double, reference_date timestamp_ntz",
        )


def fit_scaler(
    features: CustomerFeatures,
    clip_quantiles: tuple[float, float] = CLIP_QUANTILES,
    skew_threshold: float = LOG_SKEW_THRESHOLD,
) -> Scaler:
    """Fit exact clipping bounds and standardization parameters, log-transforming features that remain skewed."""
    if not features.customers:
        raise NotEnoughDataError(
            "No customer has both a dated and an invoiced purchase"
        )
    values = features.table.select(
        F.posexplode(F.array(*FEATURES)).alias("place", "value")
    )
    percentiles = exact_percentiles(
        values, "place", ["value"], clip_quantiles, features.customers
    )
    bounds = [row.value for row in sorted(percentiles.collect())]
    moments = sorted(_compute_normalized_moments(values, bounds).collect())
    scales = (
        _fit_feature(row, *bounds[row.place], features.customers, skew_threshold)
        for row in moments
    )
    return Scaler(tuple(scales), features.reference_date)


def _compute_normalized_moments(
    values: DataFrame, bounds: list[list[float]]
) -> DataFrame:
    """Compute raw moments of the clipped values, with and without the log transform, in a single pass.

    Values are first min-max scaled to [0, 1]. Clipping leaves mass at both ends of that range, so the
    variance is never small relative to the mean and plain power sums are numerically stable.
    """
    lower, upper = (
        vector_literal(bound_values)[F.col("place")] for bound_values in zip(*bounds)
    )
    value = clamp(F.col("value"), lower, upper)
    normalized = values.select(
        "place",
        safe_divide(value - lower, upper - lower).alias("plain"),
        safe_divide(
            F.log1p(value) - F.log1p(lower), F.log1p(upper) - F.log1p(lower)
        ).alias("logged"),
    )
    x, log_x = F.col("plain"), F.col("logged")
    return normalized.groupBy("place").agg(
        F.array(stable_mean(x), stable_mean(x * x), stable_mean(x * x * x)).alias(
            "plain"
        ),
        F.array(stable_mean(log_x), stable_mean(log_x * log_x)).alias("logged"),
    )


def _fit_feature(
    moments: Row, lower: float, upper: float, n: int, skew_threshold: float
) -> FeatureScale:
    base_fields = (FEATURES[moments.place], moments.place + 1, lower, upper)
    if upper - lower <= CONSTANT_RANGE_TOLERANCE * abs(upper):
        return FeatureScale(
            *base_fields, skew=0.0, use_log=False, mean_value=lower, scale_value=1.0
        )
    skew = _sample_skew(*moments.plain, n)
    use_log = abs(skew) > skew_threshold
    start, end = (math.log1p(lower), math.log1p(upper)) if use_log else (lower, upper)
    mean, mean_square = moments.logged if use_log else moments.plain[:2]
    stddev = math.sqrt(mean_square - mean**2)
    return FeatureScale(
        *base_fields,
        skew,
        use_log,
        start + (end - start) * mean,
        (end - start) * stddev,
    )


def _sample_skew(mean: float, mean_square: float, mean_cube: float, n: int) -> float:
    """Return the adjusted skewness G1 of Joanes and Gill (1998). Spark's `skewness` lacks the adjustment."""
    if n < 3:
        return 0.0
    variance = mean_square - mean**2
    third_central_moment = mean_cube - 3 * mean * mean_square + 2 * mean**3
    return third_central_moment / variance**1.5 * math.sqrt(n * (n - 1)) / (n - 2)


def _unpivot_features(features: DataFrame) -> DataFrame:
    return features.unpivot([], list(FEATURES), "feature", "value")


def estimate_clip_bounds(
    features: DataFrame, clip_quantiles: tuple[float, float] = CLIP_QUANTILES
) -> DataFrame:
    """Estimate clipping bounds in one pass, using a sketch with rank error 1 / `SKETCH_ACCURACY`."""
    bounds = F.percentile_approx("value", clip_quantiles, SKETCH_ACCURACY)
    return (
        _unpivot_features(features)
        .groupBy("feature")
        .agg(
            F.count("*").alias("customers"),
            bounds[0].alias("lower_bound"),
            bounds[1].alias("upper_bound"),
        )
    )


def summarize_scaled_features(scaled: DataFrame) -> DataFrame:
    """Return the mean, standard deviation and range of each scaled feature to validate the scaling."""
    return (
        _unpivot_features(scaled)
        .groupBy("feature")
        .agg(
            F.count("*").alias("customers"),
            round_half_even(F.avg("value"), 1).alias("scaled_mean"),
            round_half_even(F.stddev_samp("value"), 1).alias("scaled_stddev"),
            F.min("value").alias("scaled_min"),
            F.max("value").alias("scaled_max"),
        )
    )


def compute_feature_drift(features: DataFrame, scaler: Scaler) -> DataFrame:
    """Measure feature drift against a fitted scaler. Without drift, the mean is 0 and the standard deviation is 1."""
    feature_structs = F.arrays_zip(
        F.lit(scaler.features).alias("feature"),
        F.array(*scaler.features).alias("value"),
        scaler.parameter("lower_bound").alias("lower"),
        scaler.parameter("upper_bound").alias("upper"),
        F.col("vector").alias("scaled"),
    )
    value = round_half_even(F.col("value"), DRIFT_DECIMALS)
    # A placeholder row per feature keeps it in the report when there are no customers.
    placeholders = scaler.to_table(features.sparkSession).select("feature")
    return (
        scaler.with_vector(features)
        .select(F.inline(feature_structs))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("scaled").alias("customers"),
            F.count_if(value < F.col("lower")).alias("below_lower"),
            F.count_if(value > F.col("upper")).alias("above_upper"),
            F.avg("scaled").alias("scaled_mean"),
            F.stddev_samp("scaled").alias("scaled_stddev"),
        )
    )

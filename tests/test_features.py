"""Tests for customer features, exact percentiles and scaling."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import ledger, make_line, pad_features, collect_sorted_rows, run_sql
from tillwise.errors import MissingColumnsError, NotEnoughDataError
from tillwise.functions.frames import create_local_df
from tillwise.functions.numeric import round_half_even, stable_sum
from tillwise.operators import features, scaling
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.percentiles import exact_percentiles
from tillwise.queries.features import CUSTOMER_FEATURES_SQL, clip_bounds_approx
from tillwise.queries.segments import MEMBERS_SQL, profile_median_approx
from tillwise.schema import FEATURES


def make_customer_features(spark, matrix):
    schema = ", ".join(["customer_id bigint", *(f"{name} double" for name in FEATURES)])
    df = create_local_df(
        spark,
        (
            (customer_id, *row)
            for customer_id, row in enumerate(pad_features(matrix).tolist())
        ),
        schema,
    )
    return features.CustomerFeatures(df, datetime(2024, 1, 1), len(matrix))


def test_features_use_elapsed_days_not_calendar_days(tiny_ledger):
    customer_features = features.build_features(clean_lines(tiny_ledger))
    assert (customer_features.reference_date, customer_features.customers) == (
        datetime(2010, 1, 12, 10),
        3,
    )
    assert collect_sorted_rows(customer_features.table) == [
        (1, 9, 2, 25.0, 12.5, 2, 1 / 7, 3.5, 1),
        (2, 6, 1, 50.0, 50.0, 2, 0.0, 7.0, 0),
        (3, 1, 1, 13.5, 13.5, 2, 4 / 3, 9.0, 0),
    ]


@pytest.mark.parametrize(
    "reference_date, recency",
    [
        (datetime(2023, 3, 24), -2),
        (datetime(2023, 3, 26, 12), 1),
        (datetime(2023, 3, 25, 11, 59, 59, 999_999), -1),
    ],
)
def test_recency_rounds_down_and_ignores_dst(spark, reference_date, recency):
    totals_df = features.customer_totals(
        clean_lines(ledger(spark, [make_line(invoice_date="2023-03-25 12:00:00")]))
    )
    assert features.features_as_of(totals_df, reference_date).first().recency == recency


def test_build_features_raises_without_purchases(spark):
    with pytest.raises(NotEnoughDataError, match="no purchases"):
        features.build_features(clean_lines(ledger(spark, [make_line(quantity=-1)])))


def test_purchases_with_null_dates_produce_no_features(spark):
    customer_features = features.build_features(
        clean_lines(ledger(spark, [make_line(invoice_date=None)]))
    )
    assert customer_features.table.count() == customer_features.customers == 0


def test_returns_only_month_is_skipped_but_counted_in_next_snapshot(spark):
    raw_df = ledger(
        spark,
        [
            make_line(invoice_date="2024-01-31 23:59:59", quantity=4),
            make_line(invoice_date="2024-02-10 00:00:00", quantity=-1),
            make_line(invoice_date="2024-03-01 00:00:00", customer_id=2),
            make_line(invoice_date=None, invoice="1002"),
        ],
    )
    assert collect_sorted_rows(
        features.features_by_month(clean_lines(raw_df)),
        "as_of",
        "customer_id",
        "recency",
        "return_ratio",
    ) == [
        (datetime(2024, 2, 1), 1, 0, 0.0),
        (datetime(2024, 4, 1), 1, 60, 0.25),
        (datetime(2024, 4, 1), 2, 31, 0.0),
    ]


def test_stable_sum_is_bitwise_identical_across_partitionings(spark):
    values = (np.random.default_rng(0).lognormal(3, 2, 5000).round(2) * 1.1).tolist()
    df = create_local_df(spark, zip(values), "value double")
    totals = {
        df.repartition(num_partitions).agg(stable_sum(F.col("value"))).first()[0]
        for num_partitions in (1, 3, 7)
    }
    assert totals == {math.fsum(values)}


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.375, 1.015, 2.675, -0.001]
    rounded_df = create_local_df(spark, zip(values), "value double").select(
        round_half_even(F.col("value"), 2)
    )
    assert [str(row[0]) for row in rounded_df.collect()] == [
        str(value + 0.0) for value in np.round(values, 2)
    ]


def test_percentiles_of_large_groups_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = [
        rng.lognormal(size=60_000),
        np.r_[np.zeros(20_000), rng.normal(size=10_001)],
        1 + rng.random(900) * 1e-9,
        np.array([1.0, 2.0, 3.0, 4.0, 8.0]),
        np.array([7.0]),
    ]
    rows = [(key, value) for key, group in enumerate(groups) for value in group]
    df = create_local_df(spark, rows, "key int, x double")
    quantiles = [0.0, 0.01, 0.5, 0.99, 1.0]
    actual = collect_sorted_rows(
        exact_percentiles(df.repartition(9), "key", ["x"], quantiles, largest=60_000)
    )
    assert actual == [
        (
            key,
            len(group),
            pytest.approx(np.quantile(group, quantiles).tolist(), rel=1e-13),
        )
        for key, group in enumerate(groups)
    ]


def test_approx_percentiles_are_within_one_rank_on_small_dataset(spark, shop_dir):
    def is_within_one_rank(values, quantile, estimate):
        low, high = np.quantile(
            values,
            np.clip([quantile - 1 / len(values), quantile + 1 / len(values)], 0, 1),
        )
        return low - 1e-9 <= estimate <= high + 1e-9

    customers, members = (
        run_sql(sql, shop_dir).to_pandas()
        for sql in (CUSTOMER_FEATURES_SQL, MEMBERS_SQL)
    )
    for name, count, lower, upper in clip_bounds_approx(spark, shop_dir).collect():
        assert count == len(customers)
        assert is_within_one_rank(customers[name], 0.01, lower) and is_within_one_rank(
            customers[name], 0.99, upper
        )
    for cluster in profile_median_approx(spark, shop_dir).collect():
        cluster_members = members[members.cluster_id == cluster.cluster_id]
        assert cluster.customer_count == len(cluster_members)
        assert all(
            is_within_one_rank(cluster_members[name], 0.5, cluster[name])
            for name in FEATURES
        )


def test_sample_skewness_determines_log_transform(spark):
    customer_features = make_customer_features(spark, [1, 2, 3, 4, 8])
    scaler = scaling.fit_scaler(customer_features)
    scale = scaler.scales[0]
    assert scale.use_log
    assert (
        scale.lower_bound,
        scale.upper_bound,
        scale.skew,
        scale.mean_value,
        scale.scale_value,
    ) == pytest.approx((1.04, 7.84, 1.314078, 1.397316, 0.492783), abs=1e-6)
    scaled = [
        value
        for _, value in collect_sorted_rows(
            scaler.transform(customer_features.table), "customer_id", "recency"
        )
    ]
    assert scaled == pytest.approx(
        [-1.388778, -0.606157, -0.022367, 0.430456, 1.586845], abs=1e-6
    )
    with pytest.raises(MissingColumnsError, match="aov"):
        scaler.transform(customer_features.table.drop("aov"))


def test_constant_feature_scales_to_zero_and_left_skewed_feature_is_log_transformed(
    spark,
):
    customer_features = make_customer_features(
        spark, [[0.1, 1], [0.1, 9], [0.1, 9], [0.1, 10], [0.1, 10]]
    )
    scaler = scaling.fit_scaler(customer_features)
    constant, left_skewed = scaler.scales[:2]
    assert (constant.skew, constant.use_log, constant.scale_value) == (0, False, 1)
    assert left_skewed.skew < -1 and left_skewed.use_log
    assert set(
        collect_sorted_rows(scaler.transform(customer_features.table), "recency")
    ) == {(0.0,)}


def test_drift_lists_every_feature_for_empty_input(spark):
    customer_features = make_customer_features(spark, [1, 2])
    drift_df = scaling.compute_feature_drift(
        customer_features.table.limit(0), scaling.fit_scaler(customer_features)
    )
    assert collect_sorted_rows(drift_df) == [
        (name, 0, 0, 0, None, None) for name in sorted(FEATURES)
    ]


def test_subtotals_do_not_double_count_line_measures(spark):
    lines_df = clean_lines(
        ledger(spark, [make_line(quantity=2), make_line(stock_code="2", quantity=3)])
    )
    subtotals_df = features._group_for_subtotals(lines_df).agg(
        *features.line_aggregates()
    )
    assert collect_sorted_rows(subtotals_df, "bought_product", "units", "spend") == [
        ("10001", 0, 0.0),
        ("2", 0, 0.0),
        (None, 5, 25.0),
    ]

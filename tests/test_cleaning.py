"""Tests for ledger auditing, validation and cleaning."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import ledger, make_line, collect_sorted_rows
from tillwise.errors import MissingColumnsError
from tillwise.operators import cleaning
from tillwise.queries.ledger import audit_cardinalities_approx


def test_report_counts_match_cleaning_steps(tiny_ledger):
    assert tuple(cleaning.cleaning_report(tiny_ledger).first())[:12] == (
        15,
        13,
        12,
        0,
        11,
        10,
        0,
        7,
        3,
        3,
        4,
        1,
    )


def test_accepts_only_valid_timestamps_in_exact_format(spark):
    valid_dates = ["2024-02-29 23:59:59", "2023-03-26 01:30:00", "0001-01-01 00:00:00"]
    # Synthetic malformed dates.
    invalid_dates = [
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-1-01 10:00:00",
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00\n",
        " 2023-01-01 10:00:00",
        "2023-01-01 10:00:00.5",
        "2023-01-01",
        "0000-01-01 00:00:00",
        "２023-01-01 10:00:00",
        "",
    ]
    raw_df = ledger(
        spark, [make_line(invoice_date=text) for text in valid_dates + invalid_dates]
    )
    assert collect_sorted_rows(cleaning.clean_lines(raw_df), "invoice_date") == sorted(
        (datetime.fromisoformat(text),) for text in valid_dates
    )
    assert collect_sorted_rows(
        cleaning.find_rejected_lines(raw_df), "invoice_date", "reason"
    ) == sorted((text, "bad_date") for text in invalid_dates)


def test_standardizes_dates_from_custom_format(spark):
    raw_df = ledger(
        spark,
        [
            make_line(invoice_date=text)
            for text in ("3/26/2023 1:30", "13/1/2023 1:30", "soon", None)
        ],
    )
    standardized_df = cleaning.standardize_dates(raw_df, "M/d/yyyy H:mm")
    assert collect_sorted_rows(standardized_df, "invoice_date") == [
        ("13/1/2023 1:30",),
        ("2023-03-26 01:30:00",),
        ("soon",),
        (None,),
    ]


def test_lines_with_nulls_are_not_dropped_or_classified_as_returns(spark):
    raw_df = ledger(
        spark,
        [
            make_line(invoice=None, quantity=None, invoice_date=None),
            make_line(invoice="c1"),
            make_line(invoice="C1"),
        ],
    )
    assert collect_sorted_rows(
        cleaning.clean_lines(raw_df), "invoice", "kind", "line_total"
    ) == [
        ("C1", "return", 5.0),
        ("c1", "purchase", 5.0),
        (None, "purchase", None),
    ]


def test_rejected_and_clean_counts_sum_to_input_count(spark):
    unpriced_lines = [make_line(price=float("nan")), make_line(price=None)]
    raw_df = ledger(
        spark,
        [make_line(customer_id=None)] * 2
        + [make_line(stock_code="SHIP")] * 3
        + [make_line()] * 2
        + unpriced_lines,
    )
    reason_counts = Counter(
        row.reason for row in cleaning.find_rejected_lines(raw_df).collect()
    )
    assert reason_counts == {
        "no_customer": 2,
        "duplicate": 4,
        "non_product": 1,
        "bad_price": 1,
    }
    assert (
        reason_counts.total() + cleaning.clean_lines(raw_df).count() == raw_df.count()
    )


@pytest.mark.parametrize(
    "step", [cleaning.clean_lines, cleaning.cleaning_report, cleaning.ledger_checks]
)
def test_error_lists_missing_columns(tiny_ledger, step):
    with pytest.raises(MissingColumnsError, match="price, country"):
        step(tiny_ledger.drop("country", "price"))


def test_cleaning_partitions_by_customer_and_splits_only_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_PER_TASK", 250)
    monkeypatch.setattr(cleaning, "TASK_LINES", (10, 200))
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lines = [
        make_line(customer_id=max(0, i % 20 - 10), invoice=str(i)) for i in range(600)
    ]
    cleaned_df = cleaning.clean_lines(ledger(session, lines * 2)).withColumn(
        "task", F.spark_partition_id()
    )
    assignments = collect_sorted_rows(cleaned_df, "customer_id", "task")
    partition_counts = Counter(customer_id for customer_id, _ in set(assignments))
    assert (
        len(assignments) == 600
        and partition_counts.pop(0) > 1
        and set(partition_counts.values()) == {1}
    )

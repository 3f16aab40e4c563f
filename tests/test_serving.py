"""Tests for serving the saved recommender using each customer's point-in-time purchase history."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import ledger, collect_sorted_rows
from tillwise.functions.frames import create_local_df
from tillwise.sources.workspace import stored_briefly


def timestamp_at_hour(hour):
    return datetime(2024, 2, 1) + timedelta(hours=hour)


def test_temp_table_is_deleted_on_context_exit_after_error(spark):
    with pytest.raises(KeyError), stored_briefly(spark.range(3)) as temp_df:
        table_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
        assert table_dir.exists() and collect_sorted_rows(temp_df) == [(0,), (1,), (2,)]
        raise KeyError
    assert table_dir.parent.exists() and not table_dir.exists()

"""Tests that streams match batch results regardless of micro-batch boundaries and recover after restarts."""

import os
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.odd_shop import EXPORTS
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    stop_at_commit,
    write_exports,
)
from tillwise.plans.ingest import open_raw_store
from tillwise.queries.exports import LOADED_EXPORTS_SQL
from tillwise.queries.features import CUSTOMER_FEATURES_SQL
from tillwise.queries.recommendations import RECOMMEND_PRODUCTS_SQL
from tillwise.sources.shop import ShopTables
from tillwise.streaming import customers, ledger


def run_with_restarts(write_batch, start_stream, table):
    """Stream three input batches, injecting one failure before a commit and another just after a commit."""
    write_batch(0)
    start_stream().awaitTermination()
    write_batch(1)
    for committed in (False, True):
        with stop_at_commit(table.path, committed), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_stream().awaitTermination()
    write_batch(2)
    for _ in range(2):
        start_stream().awaitTermination()
    assert table.number() == 3


@pytest.fixture
def arrivals(spark, odd_shop_dir, tmp_path):
    """Return a factory that builds a stream of an `odd_shop` table and a function to write a shuffled third of it."""

    def create_stream(name, types):
        table = pq.read_table(f"{odd_shop_dir}/{name}.parquet")
        landing_dir = tmp_path / f"{name}.parquet"
        shuffled_indices = np.random.default_rng(7).permutation(len(table))
        landing_dir.mkdir()
        stream_df = ShopTables(spark, str(tmp_path)).stream(name, types)
        return stream_df, lambda batch_id: pq.write_table(
            table.take(shuffled_indices[batch_id::3]),
            landing_dir / f"{batch_id}.parquet",
        )

    return create_stream


def test_ingest_stream_loads_late_csv_files_with_old_modification_times(
    spark, odd_shop_dir, tmp_path
):
    def write_batch(batch_id):
        files = dict(list(EXPORTS.items())[batch_id::3])
        write_exports(tmp_path / "in", files)
        for name in files:
            os.utime(
                tmp_path / "in" / name, (0, datetime(2024 - batch_id, 1, 1).timestamp())
            )

    store = open_raw_store(spark, f"{tmp_path}/out")
    run_with_restarts(
        write_batch, lambda: ledger.start_ingest_stream(f"{tmp_path}/in", store), store
    )
    assert_same_table(
        store.read("ledger").drop("extra_columns").toArrow(),
        run_sql(LOADED_EXPORTS_SQL, odd_shop_dir),
    )
    assert collect_sorted_rows(store.read("refused_files"), "file_name") == [
        ("blank header.csv",),
        ("misspelt.csv",),
    ]
    assert store.read("quarantine").count() == 6

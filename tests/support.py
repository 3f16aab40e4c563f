"""Helpers for building small inputs and comparing results."""

import math
from contextlib import ExitStack, contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa

from tillwise.functions.frames import create_local_df
from tillwise.operators.points import CustomerVectors
from tillwise.schema import FEATURES, LEDGER_TYPES, to_ddl
from tillwise.sources.versioned import VersionedFolder

DEFAULT_LINE = {
    "invoice": "1001",
    "stock_code": "10001",
    "description": "MUG",
    "quantity": 1,
    "invoice_date": "2024-01-01 12:00:00",
    "price": 5.0,
    "customer_id": 1,
    "country": "Veldmark",
}

# Size limits low enough that a few hundred rows exercise the code paths meant for billions.
TINY_LIMITS = {
    "functions.frames.BROADCAST_BYTES": 0,
    "functions.frames.HOT_KEY_ROWS": 2,
    "functions.frames.HOT_KEY_SHARE": 0.1,
    "functions.tasks.MAX_TASKS": 4,
    "operators.affinity.PANEL_CELLS": 500,
    "operators.affinity.PIECE_ENTRIES": 20,
    "operators.affinity.STRIPE_ENTRIES": (50, 200),
    "operators.cells.LEVELS_PER_STEP": 3,
    "operators.cleaning.COPIES_PER_TASK": 7,
    "operators.neighbor_lists.STRIPE_LIST_CELLS": 500,
    "operators.percentiles.UNBRACKETED_VALUES": 0,
    "operators.points.DIRECT_TASKS": 1,
    "operators.points.TASK_POINTS": (5, 100),
    "operators.quality.BLOCK_CLUSTERS": 2,
    "operators.silhouette.BLOCK_CUSTOMERS": (5, 40),
    "operators.silhouette.FEW_CUSTOMERS": 0,
    "operators.silhouette.PARCEL_CUSTOMERS": 16,
    "operators.silhouette.PIECE_CUSTOMERS": 7,
    "operators.similarity.ASKERS_PER_TASK": 10,
    "operators.similarity.BLOCK_PRODUCTS": (2, 20),
    "operators.similarity.SLAB_ENTRIES": 40,
    "operators.similarity.TILES_PER_SUM": 2,
    "operators.voting.LIST_DEPTH": 12,
    "operators.ward.CELL_CLUSTERS": (50, 50),
}


@contextmanager
def split_for_scale():
    """Patch size limits so operators use the salting, bracketing and partitioning meant for very large ledgers."""
    with ExitStack() as stack:
        for name, value in TINY_LIMITS.items():
            stack.enter_context(patch(f"tillwise.{name}", value))
        yield


def make_line(**overrides):
    """Build a raw ledger line from valid defaults, applying `overrides`."""
    return tuple({**DEFAULT_LINE, **overrides}.values())


def ledger(spark, lines):
    """Create a ledger DataFrame from raw lines."""
    return create_local_df(spark, lines, to_ddl(LEDGER_TYPES))


def pad_features(matrix):
    """Zero-pad each row to the number of features."""
    matrix = np.asarray(matrix, float).reshape(len(matrix), -1)
    return np.pad(matrix, [(0, 0), (0, len(FEATURES) - matrix.shape[1])])


def create_points_df(spark, matrix, ids=None):
    """Create `CustomerVectors` from matrix rows. Customer ids default to the zero-based row index."""
    rows = zip(
        range(len(matrix)) if ids is None else ids, pad_features(matrix).tolist()
    )
    return CustomerVectors(
        create_local_df(spark, rows, "customer_id bigint, vector array<double>"),
        len(matrix),
    )


def collect_points(points):
    """Collect customer ids and vectors as two arrays, sorted by customer id."""
    return tuple(
        map(np.array, zip(*collect_sorted_rows(points.table, "customer_id", "vector")))
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or ["*"]).collect()),
        key=_row_sort_key,
    )


def write_exports(folder, records_by_filename):
    """Write each list of records to its named file, one record per line, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for filename, records in records_by_filename.items():
        (folder / filename).write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )
    return str(folder)


class Stopped(Exception):
    """Raised to simulate an interrupted job."""


@contextmanager
def stop_at_commit(path, committed=False):
    """Interrupt writes to the versioned folder at `path` after writing files, or after the commit if `committed`."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder, write, *args, **kwargs):
        if folder.path != path:
            return original_commit(folder, write, *args, **kwargs)

        def write_and_maybe_stop(version):
            write(version)
            if not committed:
                raise Stopped

        original_commit(folder, write_and_maybe_stop, *args, **kwargs)
        raise Stopped

    with patch.object(VersionedFolder, "commit", failing_commit):
        yield


def run_sql(sql, folder):
    """Run DuckDB SQL over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that columns, types and rows match, ignoring row order and within floating-point tolerance."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    sorted_tables = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_row_sort_key)
        for table in (actual, expected)
    )
    for got, wanted in zip(*sorted_tables):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def _normalize_type(data_type):
    return (
        [_normalize_type(data_type.value_type)]
        if pa.types.is_list(data_type)
        else data_type
    )


def _row_sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_key = [
        (value is None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted

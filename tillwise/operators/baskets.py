"""Pack many customers' baskets into a single row that is cheap to send to multiple tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.functions.arrays import (
    to_single_row_list,
    run_starts,
    index_in,
    iter_weighted_chunks,
)

PACKED_SCHEMA = "codes array<string>, entries bigint, customers binary, slots binary, weights binary"


@dataclass(frozen=True)
class Baskets:
    """Basket entries sorted by customer and product. `slots` holds each product's index in the sorted `codes`."""

    codes: pa.Array
    customers: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_entries(cls, entries: pa.Table) -> "Baskets":
        """Build baskets from rows of `customer_id`, `stock_code` and `weight`. Null weights become NaN."""
        codes = entries["stock_code"].unique().sort()
        customers = entries["customer_id"].to_numpy().astype(np.int64)
        slots = index_in(codes, entries["stock_code"])
        order = np.lexsort((slots, customers))
        return cls(
            codes, customers[order], slots[order], entries["weight"].to_numpy()[order]
        )

    @classmethod
    def empty(cls) -> "Baskets":
        """Return an instance with no entries."""
        return cls(
            pa.array([], pa.string()),
            np.zeros(0, np.int64),
            np.zeros(0, np.int32),
            np.zeros(0),
        )

    @classmethod
    def unpack(cls, row: pa.StructScalar) -> "Baskets":
        """Deserialize baskets from a `PACKED_SCHEMA` row."""
        num_entries = row["entries"].as_py()
        customers = np.cumsum(_decompress(row["customers"], num_entries, np.int64))
        slots = _decompress(row["slots"], num_entries, np.int32)
        return cls(
            row["codes"].values,
            customers,
            slots,
            _decompress(row["weights"], num_entries, np.float64),
        )

    def pack(self) -> dict[str, pa.Array]:
        """Serialize to the columns of one `PACKED_SCHEMA` row, compressed because a task buffers many such rows."""
        return {
            "codes": to_single_row_list(self.codes),
            "entries": pa.array([len(self.slots)]),
            "customers": _compress(np.diff(self.customers, prepend=0)),
            "slots": _compress(self.slots),
            "weights": _compress(self.weights),
        }

    def take(self, indexer: np.ndarray | slice) -> "Baskets":
        """Select entries by index array, boolean mask or slice."""
        return Baskets(
            self.codes,
            self.customers[indexer],
            self.slots[indexer],
            self.weights[indexer],
        )

    def spans(self, customers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and entry count for each of `customers`."""
        starts = np.searchsorted(self.customers, customers)
        return starts, np.searchsorted(self.customers, customers, side="right") - starts

    def pieces(self, chunk_size: int) -> Iterator["Baskets"]:
        """Yield chunks of about `chunk_size` entries without splitting any basket."""
        boundaries = np.append(run_starts(self.customers), len(self.customers))
        for chunk in iter_weighted_chunks(np.diff(boundaries), chunk_size):
            yield self.take(slice(boundaries[chunk.start], boundaries[chunk.stop]))


def _compress(values: np.ndarray) -> pa.BinaryArray:
    return pa.array([pa.compress(values.tobytes(), "zstd", asbytes=True)], pa.binary())


def _decompress(blob: pa.BinaryScalar, count: int, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(
            blob.as_buffer(), count * np.dtype(dtype).itemsize, "zstd", asbytes=True
        ),
        dtype,
    )

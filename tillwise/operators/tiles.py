"""Bounded-size tiles of the item-item matrix, the unit of work for `similarity` tasks."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwise.functions.arrays import (
    concatenated_ranges,
    from_blob,
    to_single_row_list,
    index_in,
    to_blob,
    iter_weighted_chunks,
)
from tillwise.operators.baskets import Baskets

TILE_SCHEMA = (
    "left_block int, left_codes array<string>, left_squares binary, "
    "right_block int, right_codes array<string>, right_squares binary, cells binary, dots binary"
)


class Side(NamedTuple):
    """A block of products, with their sorted stock codes and per-product sums of squared quantities."""

    block: int
    codes: pa.Array
    squares: np.ndarray

    @classmethod
    def of(cls, block: int, baskets: Baskets) -> "Side":
        """Build a side from the products in `baskets`."""
        return cls(block, baskets.codes, np.bincount(baskets.slots, baskets.weights**2))

    @classmethod
    def total(cls, partials: Sequence["Side"]) -> "Side":
        """Sum per-stripe partial results, each of which covers only the products in its stripe."""
        all_codes = pa.concat_arrays([part.codes for part in partials])
        codes = all_codes.unique().sort()
        squares = np.concatenate([part.squares for part in partials])
        return cls(
            partials[0].block, codes, np.bincount(index_in(codes, all_codes), squares)
        )


class Tile(NamedTuple):
    """The dot products between two blocks of products."""

    left: Side
    right: Side
    dots: np.ndarray

    @classmethod
    def multiply(
        cls, left_block: int, left: Baskets, right_block: int, right: Baskets
    ) -> "Tile":
        """Compute the dot products over one stripe's customers, given their baskets within each block."""
        dots = np.zeros((len(left.codes), len(right.codes)))
        starts = np.searchsorted(right.customers, left.customers)
        lengths = (
            np.searchsorted(right.customers, left.customers, side="right") - starts
        )
        for chunk in iter_weighted_chunks(lengths):
            right_idx = concatenated_ranges(starts[chunk], lengths[chunk])
            cells = (
                np.repeat(
                    left.slots[chunk].astype(int) * len(right.codes), lengths[chunk]
                )
                + right.slots[right_idx]
            )
            np.add.at(
                dots.ravel(),
                cells,
                np.repeat(left.weights[chunk], lengths[chunk])
                * right.weights[right_idx],
            )
        if left_block == right_block:
            np.fill_diagonal(dots, 0)
        return cls(Side.of(left_block, left), Side.of(right_block, right), dots)

    @classmethod
    def total(cls, partials: Sequence["Tile"]) -> "Tile":
        """Sum the per-stripe partial results for one tile."""
        left = Side.total([part.left for part in partials])
        right = Side.total([part.right for part in partials])
        dots = np.zeros((len(left.codes), len(right.codes)))
        for part in partials:
            dots[
                np.ix_(
                    index_in(left.codes, part.left.codes),
                    index_in(right.codes, part.right.codes),
                )
            ] += part.dots
        return cls(left, right, dots)

    @classmethod
    def unpack(cls, row: pa.StructScalar) -> "Tile":
        """Deserialize a tile from a `TILE_SCHEMA` row."""
        left, right = (
            Side(
                row[f"{name}_block"].as_py(),
                row[f"{name}_codes"].values,
                from_blob(row[f"{name}_squares"]),
            )
            for name in ("left", "right")
        )
        dots = np.zeros((len(left.codes), len(right.codes)))
        dots.ravel()[from_blob(row["cells"], np.int32)] = from_blob(row["dots"])
        return cls(left, right, dots)

    def pack(self) -> dict[str, pa.Array]:
        """Serialize the tile to the columns of one `TILE_SCHEMA` row, storing only nonzero cells."""
        columns = {}
        for name, side in (("left", self.left), ("right", self.right)):
            columns[f"{name}_block"] = pa.array([side.block], pa.int32())
            columns[f"{name}_codes"] = to_single_row_list(side.codes)
            columns[f"{name}_squares"] = to_blob(side.squares)
        cells = np.flatnonzero(self.dots > 0)
        return {
            **columns,
            "cells": to_blob(cells.astype(np.int32)),
            "dots": to_blob(self.dots.ravel()[cells]),
        }

    def both_ways(self) -> list["Tile"]:
        """Return this tile and its transpose, or only this tile if it is on the diagonal."""
        return (
            [self]
            if self.left.block == self.right.block
            else [self, Tile(self.right, self.left, self.dots.T)]
        )

    def cosines(self) -> np.ndarray:
        """Return the cosine similarity of each left product to each right product. Self-similarity is 0."""
        return self.dots / np.sqrt(np.outer(self.left.squares, self.right.squares))

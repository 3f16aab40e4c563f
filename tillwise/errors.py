"""Exceptions raised by jobs on invalid input."""


class TillwiseError(ValueError):
    """Base exception for invalid job input or settings."""


class MissingColumnsError(TillwiseError):
    """A table is missing required columns."""


class DirtyLedgerError(TillwiseError):
    """Strict mode found invalid rows that lenient mode would quarantine."""


class NotEnoughDataError(TillwiseError):
    """There are too few purchases or customers to fit a model."""


class ModelError(TillwiseError):
    """A model is incomplete, oversized or inconsistent with its training data."""

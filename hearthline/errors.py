"""Exceptions raised by the library."""

from collections.abc import Iterable


class HearthlineError(Exception):
    """Base class for all Hearthline exceptions."""


class MissingColumnsError(HearthlineError):
    """The input is missing required columns; `columns` lists them in sorted order."""

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"input lacks the columns {', '.join(self.columns)}")


class MissingTable(HearthlineError):
    """A task requires a table that has not been published yet."""


class PrimaryKeyViolationError(HearthlineError):
    """A write was rejected because it would produce null or duplicate primary keys."""


class ConcurrentWriteError(HearthlineError):
    """A concurrent write was detected. Tables support one writer at a time, and detection is best-effort."""


class EmptySplitError(HearthlineError):
    """There are too few listings to create non-empty training and holdout sets."""


class ModelLoadError(HearthlineError):
    """A run's saved model is missing or incomplete."""


class NoUsableRunError(HearthlineError):
    """A model has no run with a finite holdout error to register."""


class GateFailed(HearthlineError):
    """A challenger was not promoted."""

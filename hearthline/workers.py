"""Utilities for shipping the library's Python helpers to executors."""

import pickle
import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Just below the upper limit of glibc's dynamic mmap threshold.
_MALLOC_WARMUP_BYTES = 30 << 20


def enable_pickle_by_value() -> None:
    """Pickle library functions by value so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def reuse_freed_memory() -> None:
    """Make malloc reuse freed memory instead of requesting new pages. Call in tasks with many temporary arrays.

    glibc retains up to twice the size of the largest block freed so far. The block allocated here is never written to.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


class CachedPickleFunction:
    """A function pickled once for reuse across short jobs, where pickling could take longer than the job itself."""

    def __init__(self, func: Callable):
        enable_pickle_by_value()
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (self._pickled,)

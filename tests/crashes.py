"""Fault injection helpers that simulate crashes at specific points in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from hearthline.sources.namespace import Namespace, Snapshot


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def _crash_at(table: str, publish_first: bool) -> Iterator[None]:
    original_publish = Namespace.publish

    def publish_with_crash(
        namespace: Namespace, name: str, *snapshots: Snapshot
    ) -> DataFrame:
        if name != table:
            return original_publish(namespace, name, *snapshots)
        if publish_first:
            original_publish(namespace, name, *snapshots)
        raise SimulatedCrash(table)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Namespace, "publish", publish_with_crash)
        yield


def crash_before_publishing(table: str):
    """Simulate a crash after the table's new files are written but before the snapshot is published."""
    return _crash_at(table, publish_first=False)


def crash_after_publishing(table: str):
    """Simulate a crash after the table is published but before the job records the commit anywhere else."""
    return _crash_at(table, publish_first=True)

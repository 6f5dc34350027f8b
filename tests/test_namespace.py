"""Test that table writes are atomic."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from hearthline.errors import (
    ConcurrentWriteError,
    PrimaryKeyViolationError,
    MissingTable,
)
from hearthline.sources.folders import Journal
from hearthline.sources.scratch import create_local_dataframe


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_local_dataframe(
        spark, pairs, "id int, value string"
    ).coalesce(1)


def read_sorted_rows(namespace, table_name="table"):
    return sorted(map(tuple, namespace.read(table_name).collect()), key=repr)


def test_unpublished_table_does_not_exist(namespace, rows):
    namespace.stage("table", rows((1, "staged only")))
    assert (
        not namespace.exists("table")
        and namespace.tag("table", "any", "default") == "default"
    )
    with pytest.raises(MissingTable):
        namespace.read("table")


def test_overwrite_replaces_rows_with_snapshot_isolation(namespace, rows):
    snapshot_df = namespace.overwrite("table", rows((1, "old")))
    namespace.overwrite("table", rows((2, "new")))
    assert read_sorted_rows(namespace) == [(2, "new")] and snapshot_df.collect() == [
        (1, "old")
    ]


def test_failed_write_leaves_table_unchanged(namespace, rows):
    namespace.overwrite("table", rows((1, "old")))
    fail_on_last_row = when(col("id") == 99, raise_error("stop")).otherwise("")
    failing_df = namespace.spark.range(100).withColumn("value", fail_on_last_row)
    with pytest.raises((PySparkException, Py4JJavaError)):
        namespace.overwrite("table", failing_df)
    assert read_sorted_rows(namespace) == [(1, "old")]


@pytest.mark.parametrize("bad", [[(None, "a")], [(2, "a"), (2, "b")]])
def test_writes_reject_primary_key_violations(namespace, rows, bad):
    namespace.overwrite(
        "table", rows((1, "old")), primary_key=["id"], description="Things."
    )
    for write in (
        lambda: namespace.overwrite("table", rows(*bad), primary_key=["id"]),
        lambda: namespace.append("table", rows(*bad)),
        lambda: namespace.upsert("table", rows(*bad), ["id"]),
    ):
        with pytest.raises(PrimaryKeyViolationError):
            write()
    snapshot = namespace.snapshot("table")
    assert (
        read_sorted_rows(namespace),
        snapshot.primary_key,
        snapshot.description,
    ) == ([(1, "old")], ["id"], "Things.")


def test_append_to_linked_table_preserves_source_files_and_allows_new_columns(
    namespace, rows, tmp_path
):
    rows((1, "a")).write.parquet(str(tmp_path / "original"))
    original_files = sorted((tmp_path / "original").iterdir())
    namespace.link("table", str(tmp_path / "original"))
    appended_df = namespace.append(
        "table", rows((2, "b")).withColumn("extra", lit(True))
    )
    assert appended_df.collect() == [(2, "b", True)]
    assert read_sorted_rows(namespace) == [(1, "a", None), (2, "b", True)]
    assert sorted((tmp_path / "original").iterdir()) == original_files


@pytest.mark.parametrize("others", [0, 100], ids=["folded at once", "kept as changes"])
def test_upsert_replaces_rows_by_key(namespace, rows, others):
    filler_rows = [(row_id, "-") for row_id in range(1000, 1000 + others)]
    namespace.upsert("table", rows((1, "a"), *filler_rows), ["id"])
    namespace.append("table", rows((2, "b"), (None, "c"), (3, "d")))
    namespace.upsert("table", rows((2, "x"), (None, "C"), (4, "E")), ["id"])
    namespace.upsert("table", rows((2, "B")), ["id"])
    namespace.upsert("table", rows(), ["id"])
    expected = sorted(
        [(1, "a"), (2, "B"), (3, "d"), (4, "E"), (None, "C"), *filler_rows], key=repr
    )
    assert read_sorted_rows(namespace) == expected and bool(
        namespace.snapshot("table").changes
    ) == bool(others)

    namespace.append("table", rows((2, "again")))
    assert len(namespace.compact("table").inputFiles()) == 1
    assert read_sorted_rows(namespace) == sorted([*expected, (2, "again")], key=repr)


def test_appends_do_not_increase_journal_entry_size(namespace, rows):
    for row_id in range(50):
        namespace.append("table", rows((row_id, "a")))
    sizes = [
        entry.stat().st_size
        for entry in Path(namespace.path("table", "journal")).glob("*.json")
    ]
    assert (
        len(sizes) == namespace.read("table").count() == 50
        and max(sizes) - min(sizes) <= 1
    )


def test_publish_rejects_stale_snapshot(namespace, rows):
    namespace.overwrite("table", rows((1, "a")))
    stale_snapshot = namespace.snapshot("table")
    namespace.append("table", rows((2, "b")))
    with pytest.raises(ConcurrentWriteError):
        namespace.publish(
            "table",
            replace(
                stale_snapshot, folder=namespace.stage("table", rows((3, "c"))).folder
            ),
        )
    assert read_sorted_rows(namespace) == [(1, "a"), (2, "b")]


def test_journal_finds_latest_entry(spark, tmp_path: Path):
    journal = Journal(spark, str(tmp_path))
    for number in range(10):
        assert journal.last_number() == number
        journal.add(number + 1, {"text": f"é{number}"})
    assert journal.read(4) == {"text": "é3"}


def test_tables_are_written_with_zstd_compression(namespace, rows):
    namespace.overwrite("table", rows((1, "a")))
    (file,) = Path(namespace.path("table", "data")).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"

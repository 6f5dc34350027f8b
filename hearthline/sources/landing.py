"""Read landing folders as DataFrames with one row per file, and write such rows back to files."""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    translate,
    url_decode,
    url_encode,
)

from hearthline.sources.folders import Location
from hearthline.workers import enable_pickle_by_value

# Spark assigns only a few dozen files to a task, however small they are. Coalesce scans of files up to this size.
_SMALL_FILE_BYTES = 128 << 10
_SMALL_FILE_TASKS_JOINED = 32
# By default, Spark launches one listing task per file in a micro-batch, up to 10,000 tasks.
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_BYTES_PER_BATCH = 16 << 20
_LISTING_SCHEMA = "path string, stored_as string, is_file boolean"
_TEMP_SUFFIX = ".hearthline-draft"
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class LandingFolder:
    """A folder, read recursively, or a single file. Files are identified by their path relative to the folder.

    Like Spark's readers, `files`, `lines` and `new_lines` skip empty files and names starting with '_' or '.'.
    `files` caches the file listing on its first call. `all_paths` and `all_files` include empty and hidden files.
    """

    spark: SparkSession
    path: str

    def files(self, max_bytes: int) -> DataFrame:
        """Return `file_path` and `file_bytes` for each file of at most `max_bytes`."""
        num_tasks = estimate_small_file_tasks(self._scan)
        file_size = col("_metadata.file_size")
        columns = self._name(col("_metadata.file_path")).alias("file_path"), col(
            "content"
        ).alias("file_bytes")
        small_files, large_files = (
            self._scan.filter((file_size <= max_bytes) & size_filter).select(*columns)
            for size_filter in (
                file_size <= _SMALL_FILE_BYTES,
                file_size > _SMALL_FILE_BYTES,
            )
        )
        return small_files.coalesce(num_tasks).union(large_files)

    def has_file_above(self, threshold_bytes: int) -> bool:
        """Check the file listing for a file larger than `threshold_bytes`, without opening any files."""
        return not self._scan.filter(
            col("_metadata.file_size") > threshold_bytes
        ).isEmpty()

    def lines(self, threshold_bytes: int) -> DataFrame:
        """Return `file_path`, `file_size`, `block` and `line` for files larger than `threshold_bytes`.

        Lines are LF-delimited. Each file is read in parallel; a block is an input split that one task reads in order.
        """
        scan = self.spark.read.text(self.path, lineSep="\n", recursiveFileLookup=True)
        return self._located(scan.filter(col("_metadata.file_size") > threshold_bytes))

    def new_lines(self, **options: str) -> DataFrame:
        """Stream the `lines` of all files, processing each path once.

        Sets the session's file listing parallelism to a few tasks per core unless it is already configured.
        """
        if self.spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
            num_tasks = (
                _LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
            self.spark.conf.set(_LISTING_TASKS_SETTING, num_tasks)
        reader = self.spark.readStream.options(**options)
        return self._located(
            reader.text(self.path, lineSep="\n", recursiveFileLookup=True)
        )

    def all_paths(self) -> DataFrame:
        """Return `file_path` for every file, with an `is_hidden` flag for names that Spark's readers skip."""
        is_hidden = (
            col("stored_as").rlike(r"(?:\A|/)(?:\.|_(?![^/]*=))").alias("is_hidden")
        )
        return self._listing().select(
            self._known_as(col("stored_as")).alias("file_path"), is_hidden
        )

    def all_files(self) -> DataFrame:
        """Return `file_path` and `file_bytes` for every file, distributing the reads evenly across tasks."""
        parallelism = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            parallelism, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        read_partition = partial(
            _read_files, _to_arrow_uri(Location(self.spark, self.path))
        )
        files = (
            self._listing()
            .repartition(num_tasks, "path")
            .mapInArrow(read_partition, "stored_as string, file_bytes binary")
        )
        return files.select(
            self._known_as(col("stored_as")).alias("file_path"), "file_bytes"
        )

    def _listing(self) -> DataFrame:
        """List each file's `path` and `stored_as`. One task lists the top level; subfolders are listed in parallel."""
        enable_pickle_by_value()
        uri = _to_arrow_uri(Location(self.spark, self.path))
        parallelism = self.spark.sparkContext.defaultParallelism
        top_level_df = self.spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_top_level, uri), _LISTING_SCHEMA
        )
        return (
            top_level_df.repartition(parallelism, "path")
            .mapInArrow(partial(_list_recursive, uri), _LISTING_SCHEMA)
            .filter("is_file")
        )

    @cached_property
    def _scan(self) -> DataFrame:
        return self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)

    def _located(self, scan: DataFrame) -> DataFrame:
        return scan.select(
            self._name(col("_metadata.file_path")).alias("file_path"),
            col("_metadata.file_size").alias("file_size"),
            col("_metadata.file_block_start").alias("block"),
            col("value").alias("line"),
        )

    def _known_as(self, stored_path: Column) -> Column:
        return stored_path

    def _name(self, uri: Column) -> Column:
        root = Location(self.spark, self.path)
        depth = len([part for part in root.uri.split("/") if part]) - root.is_file()
        relative_path = regexp_replace(uri, rf"\A(?:[^/]++/++){{{depth}}}", "")
        return self._known_as(url_decode(replace(relative_path, lit("+"), lit("%2B"))))


class UnpackedArchive(LandingFolder):
    """Files restored from an archive table, for example to replay a feed.

    Archived paths are arbitrary strings: they may escape the folder, exceed the file name length limit or be hidden
    from Spark. They are therefore stored URL-encoded, with '~' as padding, and decoded on read.
    """

    def add(self, files: DataFrame) -> "UnpackedArchive":
        """Write one file per (`file_path`, `file_bytes`) row."""
        encoded_path = replace(url_encode("file_path"), lit("*"), lit("%2A"))
        segmented_path = regexp_replace(encoded_path, r"(.{200})(?=.)", "$1~/")
        padded_path = regexp_replace(
            segmented_path, r"(?<=\A|/)(?=[._]|\z)|(?<=_)\z", "~"
        )
        write_files(
            files.select(padded_path.alias("file_path"), "file_bytes"), self.path
        )
        return self

    def _known_as(self, stored_path: Column) -> Column:
        return url_decode(translate(stored_path, "~/", ""))


def estimate_small_file_tasks(scan: DataFrame) -> int:
    """Estimate the number of tasks needed for a scan of small files."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism, math.ceil(scan.rdd.getNumPartitions() / _SMALL_FILE_TASKS_JOINED)
    )


def write_files(chunks: DataFrame, folder: str) -> None:
    """Write (`file_path`, `file_bytes`) rows to files with those exact names, which Spark's writers don't support.

    Consecutive rows with the same path in a partition are streamed into one file. Each file is renamed to its final
    path only once complete, so failed or duplicate task attempts are safe.
    """
    target = Location(chunks.sparkSession, folder)
    target.make_folder()
    uri = _to_arrow_uri(target)
    enable_pickle_by_value()
    binary_df = chunks.select("file_path", col("file_bytes").cast("binary"))
    file_counts = binary_df.mapInArrow(
        lambda batches: _write_partition(batches, uri), "files bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def _to_arrow_uri(location: Location) -> str:
    scheme, _, rest = location.uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def _build_listing_batch(
    root: str, entries: list[pyarrow.fs.FileInfo]
) -> pa.RecordBatch:
    entries = [entry for entry in entries if not entry.path.endswith(_TEMP_SUFFIX)]
    stored_paths = [
        entry.path[len(root) :].lstrip("/") or entry.base_name for entry in entries
    ]
    columns = [
        [entry.path for entry in entries],
        stored_paths,
        [entry.is_file for entry in entries],
    ]
    return pa.record_batch(
        columns,
        pa.schema(
            {"path": pa.string(), "stored_as": pa.string(), "is_file": pa.bool_()}
        ),
    )


def _list_top_level(uri: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
    root_info = filesystem.get_file_info(root)
    yield _build_listing_batch(
        root,
        (
            [root_info]
            if root_info.is_file
            else filesystem.get_file_info(pyarrow.fs.FileSelector(root))
        ),
    )


def _list_recursive(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        yield batch
        for path, is_file in zip(
            batch["path"].to_pylist(), batch["is_file"].to_pylist(), strict=True
        ):
            if not is_file:
                yield _build_listing_batch(
                    root,
                    filesystem.get_file_info(
                        pyarrow.fs.FileSelector(path, recursive=True)
                    ),
                )


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for files_read, path in enumerate(batch["path"].to_pylist(), 1):
            with filesystem.open_input_file(path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or files_read == len(batch):
                stored_paths = batch["stored_as"][
                    files_read - len(contents) : files_read
                ]
                yield pa.record_batch(
                    {"stored_as": stored_paths, "file_bytes": contents}
                )
                contents, buffered_bytes = [], 0


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(uri)
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True)
    )
    file_count = 0
    for relative_path, chunks in groupby(rows, key=itemgetter(0)):
        temp_path = f"{root}/.{uuid.uuid4().hex}{_TEMP_SUFFIX}"
        final_path = f"{root}/{relative_path}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as stream:
            for _, content in chunks:
                stream.write(content)
        if "/" in relative_path:
            filesystem.create_dir(final_path.rpartition("/")[0])
        filesystem.move(temp_path, final_path)
        file_count += 1
    yield pa.record_batch({"files": [file_count]})

"""Read and write small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from hearthline.errors import ConcurrentWriteError


class Location:
    """A file or folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def exists(self, child: str = "") -> bool:
        """Return whether this location, or the given child path, exists."""
        return self._fs.exists(self._path.suffix(f"/{child}") if child else self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> bool:
        """Rename to `target` unless it already exists. Return whether the rename succeeded."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if not temp_file.move_to(self):
            raise ConcurrentWriteError(f"{self.uri} was written by someone else")


class Journal:
    """An append-only log of immutable JSON entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses binary search to avoid listing a long history."""

        def is_unused(number: int) -> bool:
            return not self._folder.exists(self._file_name(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused
        )

    def read(self, number: int) -> dict:
        return self._entry(number).read_json()

    def add(self, number: int, entry: dict) -> None:
        """Write the entry with the given number. Raise ConcurrentWriteError if that number already exists."""
        self._entry(number).create_json(entry)

    def _entry(self, number: int) -> Location:
        return Location(self._spark, f"{self._folder.uri}/{self._file_name(number)}")

    @staticmethod
    def _file_name(number: int) -> str:
        return f"{number:010d}.json"

"""Named Parquet tables under one root folder, updated with the write-audit-publish pattern.

Spark's overwrite mode clears a folder before writing, so a concurrent read or a crash can expose a partial table.
Instead, every write is staged in a new folder. It is committed when a journal entry points the table at it or, for an
append, when it is renamed into the table's folder. Data is never deleted. Each table assumes one writer at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from hearthline.errors import HearthlineError, MissingTable
from hearthline.operators.keys import validate_primary_key
from hearthline.operators.matching import unmatched
from hearthline.sources import catalog
from hearthline.sources.folders import Journal, Location
from hearthline.sources.scratch import PARQUET_CODEC, new_scratch_folder

# Upserted rows are compacted into the base data once they exceed this fraction of its row count.
MAX_CHANGED_FRACTION = 0.1


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its data locations, read options and metadata.

    The base data is everything under `folder`, plus any external data in `linked`. Rows in `changes` are merged on
    read, replacing base rows with the same `change_key`. `arriving` is the staging folder of the latest append.
    """

    folder: str
    schema: Mapping[str, Any]
    file_format: str = "parquet"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"recursiveFileLookup": "true"}
    )
    linked: str = ""
    changes: str = ""
    change_key: Sequence[str] = ()
    arriving: str = ""
    primary_key: Sequence[str] = ()
    description: str = ""
    tags: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.load(
            self.folder, self.file_format, self.columns, **self.options
        )
        if self.linked:
            df = spark.read.schema(self.columns).parquet(self.linked).unionByName(df)
        if self.changes:
            df = _upsert_rows(
                df,
                spark.read.schema(self.columns).parquet(self.changes),
                self.change_key,
            )
        return df


def _upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    update_keys = updates_df.select(struct(*key_columns).alias("_key"))
    return existing_df.join(
        update_keys, struct(*key_columns) == col("_key"), "left_anti"
    ).unionByName(updates_df)


@dataclass(frozen=True)
class Namespace:
    """The tables and models of one environment, such as production or a developer's sandbox.

    If `database` is set to an existing 'schema' or 'catalog.schema', every table is also synced to the catalog and
    read through it. `name` distinguishes this environment's model from others in a shared registry; it defaults to
    `database`, falling back to the last path segment of `root`.
    """

    spark: SparkSession
    root: str
    tags: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None
    database: str | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, name: str | None = None, database: str | None = None
    ) -> "Namespace":
        """Create an empty namespace in the shared checkpoint folder."""
        return cls(
            spark, new_scratch_folder(spark, "namespace"), name=name, database=database
        )

    @property
    def model_name(self) -> str:
        """The default model name for training, registration and scoring in this namespace."""
        return f"{self.name or self.database or self.path().rpartition('/')[2]}.price_model"

    def tagged(self, **tags: Any) -> "Namespace":
        """Return a copy of this namespace that records these tags in the journal entry of every write."""
        return replace(self, tags={**self.tags, **tags})

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def exists(self, name: str) -> bool:
        return self._journal(name).last_number() > 0

    def snapshot(self, name: str) -> Snapshot:
        """Return the table's current snapshot. Raise MissingTable if it was never published."""
        journal = self._journal(name)
        if not (version := journal.last_number()):
            raise MissingTable(f"{self.root} has no table {name}")
        return Snapshot(**journal.read(version))

    def tag(self, name: str, tag: str, default: Any = None) -> Any:
        """Return a tag from the current snapshot, or `default` if the table or tag doesn't exist."""
        return (
            self.snapshot(name).tags.get(tag, default) if self.exists(name) else default
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table. Later overwrites don't affect the returned DataFrame."""
        if self.database and self.spark.catalog.tableExists(
            full_name := catalog.table_name(self.database, name)
        ):
            return self.spark.table(full_name)
        return self.snapshot(name).read(self.spark)

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data folder of this table."""
        return Location(self.spark, self.path(name, "data", uuid.uuid4().hex)).uri

    def stage(self, name: str, df: DataFrame) -> Snapshot:
        """Write `df` to a staging folder that is not yet visible to the table's readers."""
        folder = self.new_folder(name)
        df.write.parquet(folder, compression=PARQUET_CODEC)
        return Snapshot(folder, df.schema.jsonValue())

    def publish(
        self, name: str, snapshot: Snapshot, staged_append: Snapshot | None = None
    ) -> DataFrame:
        """Validate the primary key and commit the snapshot, plus any `staged_append`, as the table's current version.

        Return the appended rows if `staged_append` is given, otherwise the whole table. Raise ConcurrentWriteError if
        the snapshot is based on a stale version. This optimistic check catches most conflicts, but it is not a lock.
        """
        if snapshot.primary_key:
            df = snapshot.read(self.spark)
            if staged_append:
                df = df.unionByName(
                    staged_append.read(self.spark), allowMissingColumns=True
                )
            validate_primary_key(df, snapshot.primary_key)
        if self.database and (snapshot.linked or snapshot.changes):
            # Compact first, because a catalog table has a single location.
            snapshot = self._folded(name, snapshot)
        journal = self._journal(name)
        version = (snapshot.version or journal.last_number()) + 1
        staging_folder = staged_append.folder if staged_append else snapshot.arriving
        snapshot = replace(
            snapshot,
            version=version,
            arriving=staging_folder,
            tags={**snapshot.tags, **self.tags},
        )
        journal.add(version, asdict(snapshot))
        if staged_append:
            staged_append = replace(
                staged_append, folder=f"{snapshot.folder}/{uuid.uuid4().hex}"
            )
            if not Location(self.spark, staging_folder).move_to(
                Location(self.spark, staged_append.folder)
            ):
                raise HearthlineError(
                    f"could not rename {staging_folder} to {staged_append.folder}"
                )
        if self.database:
            catalog.register_snapshot(self.spark, self.database, name, snapshot)
        return (staged_append or snapshot).read(self.spark)

    def expose(self, name: str) -> None:
        """Sync a table to the catalog after a write that bypassed it or was interrupted before registration."""
        snapshot = self.snapshot(name)
        if snapshot.linked or snapshot.changes:
            self.publish(name, snapshot)
        else:
            catalog.register_snapshot(self.spark, self.database, name, snapshot)

    def link(self, name: str, path: str) -> DataFrame:
        """Point the table at existing Parquet data without copying it. Later writes don't modify the linked data."""
        empty_snapshot = self._empty(name, self.spark.read.parquet(path).schema)
        return self.publish(
            name, replace(empty_snapshot, linked=Location(self.spark, path).uri)
        )

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        primary_key: Sequence[str] = (),
        description: str = "",
    ) -> DataFrame:
        """Replace the whole table and return it."""
        return self.publish(
            name,
            replace(
                self.stage(name, df), primary_key=primary_key, description=description
            ),
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. New columns are added to the schema and are null in existing rows."""
        current = (
            self.snapshot(name) if self.exists(name) else self._empty(name, df.schema)
        )
        current = self._folded(name, current) if current.changes else current
        staged_append = self.stage(name, df)
        existing_schema = current.columns
        merged_schema = StructType(
            existing_schema.fields
            + [
                column
                for column in df.schema
                if column.name not in existing_schema.names
            ]
        )
        return self.publish(
            name, replace(current, schema=merged_schema.jsonValue()), staged_append
        )

    def last_append_arrived(self, name: str) -> bool:
        """Return False if the latest append wrote its journal entry and tags but stopped before committing its rows."""
        staging_folder = self.snapshot(name).arriving
        return not (staging_folder and Location(self.spark, staging_folder).exists())

    def upsert(
        self, name: str, updates_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert rows using a null-safe match on `key_columns`, and return the table.

        Only changed rows are written until they exceed MAX_CHANGED_FRACTION, which triggers compaction. `updates_df`
        is evaluated more than once, so materialize it first.
        """
        if not self.exists(name):
            return self.overwrite(name, updates_df)
        if updates_df.isEmpty():
            return self.read(name)
        current = self.snapshot(name)
        if current.changes and list(current.change_key) != list(key_columns):
            current = self._folded(name, current)
        if current.changes:
            updates_df = _upsert_rows(
                Snapshot(current.changes, current.schema).read(self.spark),
                updates_df,
                key_columns,
            )
        base_df = replace(current, changes="").read(self.spark)
        if updates_df.count() > MAX_CHANGED_FRACTION * base_df.count():
            return self.publish(
                name,
                self._folded(
                    name,
                    current,
                    unmatched(base_df, updates_df, key_columns).unionByName(updates_df),
                ),
            )
        changes_folder = self.stage(name, updates_df.hint("rebalance")).folder
        return self.publish(
            name, replace(current, changes=changes_folder, change_key=key_columns)
        )

    def compact(self, name: str) -> DataFrame:
        """Compact a Parquet table fragmented by many small writes into one folder of evenly sized files."""
        current = self.snapshot(name)
        return self.publish(
            name,
            self._folded(name, current, current.read(self.spark).hint("rebalance")),
        )

    def _folded(
        self, name: str, snapshot: Snapshot, df: DataFrame | None = None
    ) -> Snapshot:
        """Write the snapshot's rows, or `df` if given, to a single new folder and return the updated snapshot."""
        staged = self.stage(name, snapshot.read(self.spark) if df is None else df)
        return replace(snapshot, folder=staged.folder, linked="", changes="")

    def _empty(self, name: str, schema: StructType) -> Snapshot:
        folder = Location(self.spark, self.new_folder(name))
        folder.make_folder()
        return Snapshot(folder.uri, schema.jsonValue())

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, self.path(name, "journal"))

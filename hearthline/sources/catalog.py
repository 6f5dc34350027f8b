"""Register namespace tables in the Spark SQL catalog so they can be queried by name."""

import uuid
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

if TYPE_CHECKING:
    from hearthline.sources.namespace import Snapshot


def table_name(database: str, table: str) -> str:
    return ".".join(f"`{part}`" for part in [*database.split("."), table])


def register_snapshot(
    spark: SparkSession, database: str, table: str, snapshot: "Snapshot"
) -> None:
    """Sync the catalog table with the snapshot's location, schema, description and primary key.

    The table is external, so catalog changes never delete data. Location updates and new columns are applied in place;
    the table is recreated only when a column is removed or changed. A managed table with the same name is renamed,
    since dropping it would delete its data.
    """
    full_name = table_name(database, table)
    schema = snapshot.columns.toNullable()
    if spark.catalog.tableExists(full_name):
        existing_schema = spark.table(full_name).schema
        if spark.catalog.getTable(full_name).tableType != "EXTERNAL":
            backup_name = table_name(
                database.rpartition(".")[2], f"{table}_replaced_{uuid.uuid4().hex[:8]}"
            )
            spark.sql(f"ALTER TABLE {full_name} RENAME TO {backup_name}")
        elif (
            existing_schema.simpleString()
            != schema[: len(existing_schema)].simpleString()
        ):
            spark.sql(f"DROP TABLE {full_name}")
        else:
            if new_fields := schema.fields[len(existing_schema) :]:
                spark.sql(
                    f"ALTER TABLE {full_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
                )
            spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {_quote_literal(snapshot.folder)}"
            )
    if not spark.catalog.tableExists(full_name):
        spark.catalog.createTable(
            full_name, snapshot.folder, snapshot.file_format, schema, **snapshot.options
        )
    properties = f"comment = {_quote_literal(snapshot.description)}, primary_key = {_quote_literal(','.join(snapshot.primary_key))}"
    spark.sql(f"ALTER TABLE {full_name} SET TBLPROPERTIES ({properties})")


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

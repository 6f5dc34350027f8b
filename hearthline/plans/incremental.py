"""Incremental upserts into silver and gold. An interrupted merge leaves the existing table unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthline import tables
from hearthline.operators.cleaning import conform_to_bronze_schema, to_silver
from hearthline.operators.features import to_gold
from hearthline.operators.keys import resolve_id_collisions
from hearthline.operators.upserts import (
    INSERTED,
    detect_gold_changes,
    detect_silver_changes,
)
from hearthline.plans.refresh import publish_lookup, publish_silver, refresh_gold
from hearthline.schema import LISTING_KEY
from hearthline.sources.namespace import Namespace
from hearthline.sources.scratch import PARQUET_CODEC, materialize_columnar


def merge_into_silver(namespace: Namespace, raw: DataFrame) -> DataFrame:
    """Upsert new raw listings into silver by listing key, and return the changed rows with their change_type.

    The resulting table matches a full rebuild from all rows, so the merge is idempotent.
    """
    if not namespace.exists(tables.SILVER):
        return publish_silver(namespace, conform_to_bronze_schema(raw)).withColumn(
            "change_type", lit(INSERTED)
        )
    stored = namespace.read(tables.SILVER)
    incoming = materialize_columnar(
        to_silver(conform_to_bronze_schema(raw)), PARQUET_CODEC
    )
    changes = materialize_columnar(
        detect_silver_changes(stored, incoming), PARQUET_CODEC
    )
    is_new = col("change_type") == INSERTED
    changes = resolve_id_collisions(
        changes.filter(is_new), "house_id", LISTING_KEY, stored
    ).unionByName(changes.filter(~is_new))
    namespace.upsert(tables.SILVER, changes.drop("change_type"), ["house_id"])
    return changes


def merge_into_gold(namespace: Namespace) -> DataFrame:
    """Upsert changes from the current silver table into gold, and return the changed rows with their change_type.

    One new listing changes the locality count of every listing in its locality, so all features are compared. This
    also catches up after any number of silver merges or an interrupted gold merge. Usually most rows differ, in which
    case gold is fully rewritten.
    """
    if not namespace.exists(tables.GOLD):
        return refresh_gold(namespace).withColumn("change_type", lit(INSERTED))
    current = to_gold(namespace.read(tables.SILVER), publish_lookup(namespace))
    changes = materialize_columnar(
        detect_gold_changes(namespace.read(tables.GOLD), current), PARQUET_CODEC
    )
    namespace.upsert(tables.GOLD, changes.drop("change_type"), ["house_id"])
    return changes

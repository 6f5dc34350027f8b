"""Change detection for upserts into the silver and gold tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    get,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from hearthline.operators.cleaning import listing_hash
from hearthline.operators.matching import matched, add_max_match
from hearthline.schema import BRONZE_COLUMNS, GOLD_COLUMNS, LISTING_KEY
from hearthline.sources.scratch import materialize_columnar

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def detect_silver_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming silver rows that are new or supersede a stored row, with their change_type.

    Updates keep the stored house_id. Both sides are prefiltered on the 8-byte hashes of their keys, so only rows with
    a match on the other side are shuffled.
    """
    key_hash = listing_hash()
    stored_matches = materialize_columnar(matched(stored, incoming, [key_hash]))
    flagged = add_max_match(incoming, stored_matches, [key_hash], lit(1), highest=1)
    has_match = col("_answer") == 1
    unmatched = flagged.filter(~has_match).select(
        *BRONZE_COLUMNS, "house_id", lit(INSERTED).alias("change_type")
    )
    incoming_matches = flagged.filter(has_match).drop("_answer")
    candidates = stored_matches.withColumn("_stored_id", col("house_id")).unionByName(
        incoming_matches, allowMissingColumns=True
    )

    # Each key has at most two rows here, and the stored row takes precedence on a tie.
    sort_order = [
        asc_nulls_last(name) for name in BRONZE_COLUMNS if name not in LISTING_KEY
    ]
    window = Window.partitionBy(key_hash, *LISTING_KEY).orderBy(
        *sort_order, asc_nulls_last("_stored_id")
    )
    ranked = candidates.withColumns(
        {"_rank": row_number().over(window), "_beaten": lead("_stored_id").over(window)}
    )
    changes = ranked.filter((col("_rank") == 1) & isnull("_stored_id")).select(
        *BRONZE_COLUMNS,
        coalesce("_beaten", "house_id").alias("house_id"),
        when(isnull("_beaten"), INSERTED).otherwise(UPDATED).alias("change_type"),
    )
    return changes.unionByName(unmatched)


def detect_gold_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the current gold rows that are new or differ from the stored table, with their change_type."""
    row = struct(*GOLD_COLUMNS)
    joined = current.join(
        stored.select("house_id", row.alias("_stored")), "house_id", "left"
    )
    change_type = when(isnull("_stored"), INSERTED).otherwise(UPDATED)
    return joined.filter(~row.eqNullSafe(col("_stored"))).select(
        *GOLD_COLUMNS, change_type.alias("change_type")
    )


def label_changes(merged: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a change_type (inserted, updated or unchanged) to every row of a merged table."""
    labels = lit([UNCHANGED, INSERTED, UPDATED])
    label_index = (array_position(labels, col("change_type")) - 1).cast("int")
    labelled = add_max_match(merged, changes, ["house_id"], label_index, highest=2)
    return labelled.select(*merged.columns, get(labels, "_answer").alias("change_type"))

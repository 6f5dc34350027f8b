"""Primary key validation, deduplication and hash collision resolution.

The checks sort violations before calling `first()`. Otherwise Spark would scan a valid table incrementally, a few
partitions at a time.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    row_number,
    struct,
    when,
)

from hearthline.errors import PrimaryKeyViolationError
from hearthline.functions.hashing import key_hash
from hearthline.functions.rules import all_not_null
from hearthline.sources.scratch import materialize_columnar


def validate_primary_key(df: DataFrame, key: Sequence[str]) -> None:
    """Raise PrimaryKeyViolationError if any row has a null or duplicate key."""
    violations_df = (
        df.groupBy(*key).count().filter((col("count") > 1) | ~all_not_null(key))
    )
    if violation := violations_df.orderBy(*key).first():
        raise PrimaryKeyViolationError(
            f"primary key is null or repeated, for example {violation.asDict()}"
        )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns from left to right, ascending with nulls last.

    Null keys compare equal. Spark also applies the rank filter before the shuffle, so each task emits one row per
    key regardless of skew.
    """
    sort_columns = [asc_nulls_last(name) for name in df.columns if name not in key]
    rank = row_number().over(Window.partitionBy(*key).orderBy(*sort_columns))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def resolve_id_collisions(
    df: DataFrame,
    id_column: str,
    key: Sequence[str],
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Rehash rows whose id is duplicated or already in `existing_df`, until all ids are unique.

    A 64-bit hash starts to collide at a few billion keys. The collision check reads only the id column, and `df`
    itself is returned when there are no collisions. Rows must be unique by `key`.
    """
    for attempt in count(1):
        ids_df = df.select(id_column)
        if existing_df is not None:
            ids_df = ids_df.unionByName(
                existing_df.select(id_column).join(ids_df, id_column, "left_semi")
            )
        collisions_df = (
            ids_df.groupBy(id_column)
            .agg(F.count("*").alias("_holders"))
            .filter(col("_holders") > 1)
        )
        if not collisions_df.orderBy(id_column).first():
            return df
        new_id = when(isnull("_holders"), col(id_column)).otherwise(
            key_hash(key, seed=attempt)
        )
        flagged_df = df.join(materialize_columnar(collisions_df), id_column, "left")
        validate_primary_key(
            flagged_df.filter(isnotnull("_holders")).select(struct(*key).alias("key")),
            ["key"],
        )
        df = flagged_df.withColumn(id_column, new_id).select(*df.columns)

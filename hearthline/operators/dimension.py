"""Left joins against a dimension table with unique keys, handling large dimensions and skewed join keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from hearthline.sources.scratch import materialize

# Conservative size estimate for a fixed-width value or string offset, including hash table overhead.
_BYTES_PER_FIELD = 32


@dataclass(frozen=True)
class Dimension:
    """A materialized dimension table that is unique by `keys`, with its measured size."""

    rows: DataFrame
    keys: Sequence[str]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Materialize the DataFrame and measure its size."""
        df = materialize(df)
        return cls(df, keys, df.agg(size_in_bytes(df)).first()[0])

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    def attach_to(self, fact_df: DataFrame) -> DataFrame:
        """Left join the dimension to `fact_df`. Its columns are null where the join key is null or unmatched.

        The dimension is broadcast if its measured size is within the session's broadcast threshold. Otherwise both
        sides are shuffled, and hot keys in the fact table are salted.
        """
        if self.size_bytes <= broadcast_threshold(fact_df.sparkSession):
            joined_df = fact_df.join(broadcast(self.rows), list(self.keys), "left")
        else:
            joined_df = _salted_left_join(fact_df, self.rows, self.keys)
        return joined_df.select(
            *fact_df.columns,
            *[name for name in self.rows.columns if name not in self.keys]
        )


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate giving an upper bound on memory use. Supports strings, fixed-width types and their arrays."""
    sizes = [_value_bytes(col(field.name), field.dataType) for field in df.schema]
    return coalesce(F.sum(sum(sizes)), lit(0))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    zero = payload_bytes = lit(0).cast("bigint")
    if isinstance(data_type, StringType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value, zero, lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
    return coalesce(payload_bytes, zero) + _BYTES_PER_FIELD


def broadcast_threshold(spark: SparkSession) -> int:
    """spark.sql.autoBroadcastJoinThreshold in bytes; negative where broadcasts are switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _salted_left_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join, salting each key in proportion to its fact row count and replicating its dimension row per salt."""
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed_key = xxhash64(*join_keys).alias("_key")
    key_counts_df = materialize(fact_df.groupBy(hashed_key).count())
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 1
    # Fewer than `num_partitions` keys can exceed the average partition size, which bounds this broadcast.
    hot_keys_df = key_counts_df.select(
        "_key", ceil(col("count") * (num_partitions / total_rows)).alias("_ways")
    ).filter(col("_ways") > 1)
    num_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", hashed_key).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return joined_df.select(*df.columns, salt.alias("_salt"))

    # Salt by partition id rather than randomly, so a retried task gets the same salt.
    salted_fact_df = add_salt(fact_df, spark_partition_id() % num_salts)
    replicated_dim_df = add_salt(dim_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_fact_df.join(
        replicated_dim_df.hint("merge"), [*join_keys, "_salt"], "left"
    )

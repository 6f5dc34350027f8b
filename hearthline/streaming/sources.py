"""Parquet streaming sources: read new files from a folder, or replay a stored table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearthline.sources.folders import Location
from hearthline.sources.scratch import new_scratch_folder

FILE_SOURCE_OPTIONS = {
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Limit the micro-batch size when processing a backlog.
    "maxBytesPerTrigger": str(256 << 30),
}
REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in the folder or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **FILE_SOURCE_OPTIONS)
        .parquet(folder)
    )


def replay_batch_number(num_batches: int = REPLAY_BATCHES) -> Column:
    """Hash Parquet rows into batches by file name and row index, spreading duplicates and timestamps across batches."""
    return pmod(
        xxhash64("_metadata.file_name", "_metadata.row_index"), lit(num_batches)
    )


def replay_table(
    table: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from a stored Parquet table.

    All rows are replayed in `num_batches` batches. The query restarts for each batch and resumes from its checkpoint.
    """
    spark = table.sparkSession
    folder = new_scratch_folder(spark, "replay")
    table.withColumn("delivery", replay_batch_number(num_batches)).write.partitionBy(
        "delivery"
    ).parquet(f"{folder}/waiting")
    input_dir = Location(spark, f"{folder}/inbox")
    input_dir.make_folder()
    for batch_number in range(num_batches):
        partition_dir = Location(spark, f"{folder}/waiting/delivery={batch_number}")
        target = f"{input_dir.uri}/{batch_number}"
        if partition_dir.exists():
            partition_dir.move_to(Location(spark, target))
        else:
            table.filter(lit(False)).write.parquet(target)
        start_query(
            read_parquet_stream(spark, input_dir.uri, table.schema)
        ).awaitTermination()

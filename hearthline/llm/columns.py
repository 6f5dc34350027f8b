"""Running batch functions over a text column, and adding their results to a table whatever its other columns are."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.llm.ragged import Ragged, chunk_slices
from hearthline.workers import enable_pickle_by_value

CHUNK_BYTES = 1 << 20
# Each row counts for this much beside its text, so that a portion of tiny texts is bounded too.
_ROW_BYTES = 256

Arrays = Sequence[np.ndarray | pa.Array]


def named(name: str) -> Column:
    """The column of exactly this name, even if the name holds a dot."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """The text column with nulls as empty texts, and broken UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """A name for a working column that no table has."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns. They replace columns of the same names; all others stay."""
    holder = temp_column_name()
    held = rows.withColumn(holder, result)
    return held.withColumns(
        {name: col(holder)[name] for name in held.schema[holder].dataType.names}
    ).drop(holder)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], portion_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[Ragged, *tuple[pa.Array, ...]]]:
    """The texts of the first column and the values of the others, a bounded amount at a time. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(0)).fill_null(0).to_numpy() + _ROW_BYTES
        for rows in chunk_slices(sizes, portion_bytes):
            texts, *others = batch[rows].columns
            yield Ragged.of_bytes(texts), *others


def apply_text_udf(
    function: Callable[..., Arrays],
    schema: str,
    text: Column,
    *others: Column,
    portion_bytes: int = CHUNK_BYTES,
) -> Column:
    """A struct of this schema, from a function that takes a portion of texts and gives an array for each field."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def apply(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for portion in iter_text_chunks(
            map(pa.RecordBatch.from_struct_array, inputs), portion_bytes
        ):
            yield pa.record_batch(
                list(function(*portion)), schema=fields
            ).to_struct_array()
        _release_arrow_memory()

    apply.__name__ = function.__name__
    enable_pickle_by_value()
    arguments = [
        column.alias(f"input{number}") for number, column in enumerate((text, *others))
    ]
    return arrow_udf(apply, struct)(F.struct(*arguments))


def map_arrow_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema: str,
) -> DataFrame:
    """Rows of this schema, from a function that takes a partition's batches and yields an array for each column."""
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for arrays in function(batches):
            yield pa.record_batch(list(arrays), schema=fields)
        _release_arrow_memory()

    apply.__name__ = function.__name__
    enable_pickle_by_value()
    return rows.mapInArrow(apply, struct)


def _release_arrow_memory() -> None:
    """A Python worker outlives its task, and Arrow would keep what it has freed from all other users."""
    pa.default_memory_pool().release_unused()

"""Helpers for applying Arrow batch functions to DataFrames and joining their results."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch.llm.arrays import Ragged, balanced_slices, group_offsets
from platewatch.operators.skew import (
    find_skewed_keys_from_counts,
    fits_broadcast,
    salted_join,
)
from platewatch.session import limit_arrow_batch_size

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]

# Bytes of text a task processes per batch. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20

# Maximum rows per join key in one task. Kept low because a row may hold an entire document.
SKEW_THRESHOLD = 200

# Names of the columns returned by `text_key`.
TEXT_KEY_COLUMNS = ["id", "check"]


def valid_utf8_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    return valid_utf8_text(column).cast("binary").alias(column)


def text_key() -> list[Column]:
    """Return a composite key for joining results back to documents with possibly null or duplicate ids.

    Rows share a key only if they have the same text, so their results are interchangeable.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(valid_utf8_text()))
    return [doc_id.alias("id"), F.hash(valid_utf8_text()).alias("check")]


def broadcast_model(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Broadcast a bounded-size model along with its class, and return a function that loads it."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def annotate(
    df: DataFrame,
    schema: str,
    compute_columns: Callable[[Iterator[Ragged]], Iterable[Columns]],
    text: str = "text",
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_columns` to each partition's text batches.

    Batches are roughly equal in byte size. Only the text column leaves the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def annotate_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = split_batches_by_bytes(
            (pa.record_batch([column], [text]) for column in columns), text
        )
        for result in compute_columns(
            Ragged.from_binary(batch[text]) for batch in batches
        ):
            yield _to_record_batch(result, arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on its result.
    temp_column = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, annotate_udf.asNondeterministic()(text_bytes(text)))
    return df.withColumns(
        {field: F.col(temp_column)[field] for field in result_type.names}
    ).drop(temp_column)


def map_batches(
    df: DataFrame, schema: str, transform: Callable[[Batches], Iterable[Columns]]
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields plain columns in `schema` order."""
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_partition(batches: Batches) -> Batches:
        return (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        )

    return df.mapInArrow(process_partition, result_type)


def split_batches_by_bytes(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so each has at most `limit` bytes in the binary `column`, or a single row."""
    for batch in batches:
        for row_slice in balanced_slices(
            Ragged.from_binary(batch[column]).offsets, limit
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Batches, key: str, column: str, limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `key` so that no key spans two batches.

    Yields batches with about `limit` bytes in the binary `column`, along with their group offsets.
    The caller is responsible for bounding group size.
    """

    def split_at_key_boundaries(
        buffered: list[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        combined = pa.concat_batches(buffered)
        key_offsets = group_offsets(combined[key].to_numpy())
        for group_slice in balanced_slices(
            Ragged.from_binary(combined[column]).offsets[key_offsets], limit
        ):
            offsets = key_offsets[group_slice.start : group_slice.stop + 1]
            yield combined[offsets[0] : offsets[-1]], offsets - offsets[0]

    buffered = []
    for batch in split_batches_by_bytes(batches, column, limit):
        buffered.append(batch)
        if sum(chunk[column].nbytes for chunk in buffered) > limit:
            *complete_batches, (last_batch, _) = split_at_key_boundaries(buffered)
            buffered = [last_batch]
            yield from complete_batches
    if buffered:
        yield from split_at_key_boundaries(buffered)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def unnest(list_array: pa.ListArray) -> tuple[np.ndarray, pa.RecordBatch]:
    """Explode a list-of-structs column, returning the parent row indices and the structs."""
    parent_indices = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
    return parent_indices, pa.RecordBatch.from_struct_array(list_array.flatten())


def join_counted(
    df: DataFrame, group_counts: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `group_counts`, salting skewed keys based on the group sizes in `count`."""
    return salted_join(
        df,
        group_counts,
        key,
        find_skewed_keys_from_counts(group_counts, key, SKEW_THRESHOLD),
        how,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and add a broadcast hint if it fits; otherwise joins shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)

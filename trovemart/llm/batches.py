"""Helpers for applying vectorized functions to DataFrame text in bounded batches and managing intermediate data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trovemart.sources.shipping import ship_library

# Approximate bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 1 << 20
ROW_KEY = ["_trovemart_doc", "_trovemart_text"]
ROW_KEY_SCHEMA = ", ".join(f"{name} long" for name in ROW_KEY)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]


def read_source_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents``, from the source directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add :data:`ROW_KEY`, the key for joining results back to documents even if ids are null or duplicated."""
    doc_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_bytes()))
    return docs.withColumns(dict(zip(ROW_KEY, (doc_key, F.crc32(text_bytes())))))


def take_row_keys(batch: pa.RecordBatch, indices: np.ndarray | list[int]) -> Columns:
    """Return the :data:`ROW_KEY` columns for the rows at ``indices``."""
    return {name: batch[name].take(pa.array(indices, pa.int64())) for name in ROW_KEY}


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split an Arrow batch, whose size depends on the session config, into slices of about ``slice_bytes``."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def annotate(
    docs: DataFrame, func: Callable[..., Columns], schema: str, *extra_cols: Column
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``func(texts, *extra_cols)`` with one value per text.

    Only the text and ``extra_cols`` are serialized to Python. All other columns stay in the JVM.
    """
    ship_library(docs.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts, *arrays):
        outputs = [
            func(texts[chunk].to_pylist(), *(arr[chunk] for arr in arrays))
            for chunk in iter_batch_slices(texts)
        ]
        return pa.concat_arrays(
            [
                to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in outputs
            ]
        )

    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = "_trovemart_result"
    annotated = docs.withColumn(result_col, udf(text_bytes(), *extra_cols))
    return (
        annotated.drop(*spark_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def expand(
    df: DataFrame, func: Callable[[list[bytes], pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func(texts, batch)`` to produce zero or more rows of ``schema`` per text."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"]):
                yield to_record_batch(
                    func(batch["text"][chunk].to_pylist(), batch[chunk]), arrow_schema
                )

    # Sanitize column names, since Spark would parse a dot as struct field access.
    safe_names = (
        name if name.isidentifier() else f"_trovemart_{i}"
        for i, name in enumerate(df.columns)
    )
    return (
        df.withColumn("text", text_bytes())
        .toDF(*safe_names)
        .mapInArrow(process_partition, spark_schema)
    )


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func(**row)`` to produce rows of ``schema``. Each input row should be a bounded unit of work."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(spark_schema))

    def process_partition(batches):
        for batch in batches:
            for index in range(len(batch)):
                rows = list(func(**batch.slice(index, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(process_partition, spark_schema)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert columns to an Arrow batch. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(data_type)
        is_hash = isinstance(values, np.ndarray) and values.dtype == np.uint64
        return pa.array(values.view(np.int64) if is_hash else values, data_type)

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a result is materialized, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)

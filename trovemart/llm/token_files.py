"""Stores token ids in grammar-compressed files that support both full scans and random access.

The output directory contains two Parquet tables:

``shards``
    One row per shard of consecutive documents. It has the writer's partition id ``part``, the ``offset`` of its first
    token within that partition, ``n_tokens``, the ``doc_ids``, and the grammar: ``first_rule``, and the arrays
    ``left``, ``right``, ``lengths``, ``symbols`` and ``doc_symbols``. Arrays hold unsigned 32-bit integers split into
    byte planes, least significant first, so that the Parquet codec can compress away the unused high bytes.
``parts``
    The global token offset of each ``part``. It is written last, so a directory without it is an incomplete write.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trovemart.llm.batches import to_record_batch, iter_batch_slices, text_bytes
from trovemart.llm.grammar import Grammar, compress
from trovemart.llm.prefix_sums import compute_partition_offsets
from trovemart.llm.tokens import TOKEN_ID_DTYPE, encode, broadcast_tokenizer
from trovemart.llm.words import sizes_to_offsets
from trovemart.sources.shipping import ship_library

# A shard holds about this many bytes of text, or one longer document. It is the unit of random access.
SHARD_BYTES = 1 << 20

_ARRAY_COLUMNS = ("left", "right", "lengths", "symbols", "doc_symbols")
_SHARD_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("part", "offset", "n_tokens", "first_rule")]
    + [("doc_ids", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in _ARRAY_COLUMNS]
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Rows are large, so the writer must check its buffer sizes after every row to keep pages and row groups small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ``doc_id`` order to the new directory ``path``.

    A null or empty text encodes to just ``end_id``. Null document ids sort first, and rows with the same ``doc_id``
    are all written, ordered by text checksum. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    sort_keys = ["doc_id", F.crc32("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    compress_fn = partial(
        _compress_partition,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        shard_bytes,
    )
    shards = ordered.mapInArrow(compress_fn, from_arrow_schema(_SHARD_SCHEMA))
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")
    parts = compute_partition_offsets(
        _read_shards(spark, path), "part", part_start=F.col("n_tokens")
    )
    parts.coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 1 << 62
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` for each document, with ``ids`` as little-endian unsigned 32-bit integers.

    If ``start`` or ``stop`` is given, only tokens in that range of global offsets are decoded, and each row describes
    the portion of a document that falls within the range.
    """
    ship_library(spark)
    parts = spark.read.parquet(f"{path}/parts")
    shards = _read_shards(spark, path)
    if start > 0 or stop < 1 << 62:
        part_bounds = (
            F.max(F.when(F.col("part_start") <= offset, F.col("part")))
            for offset in (start, stop)
        )
        shards = shards.filter(
            F.col("part").between(*map(F.lit, parts.agg(*part_bounds).first()))
        )
    shards = shards.join(F.broadcast(parts), "part").withColumn(
        "start", F.expr("part_start + offset")
    )
    overlapping_shards = shards.filter(
        (F.col("start") < stop) & (F.expr("start + n_tokens") > start)
    )
    return overlapping_shards.mapInArrow(
        partial(_decompress_shards, start, stop), from_arrow_schema(_DOCUMENT_SCHEMA)
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _compress_partition(
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    _raise_malloc_trim_threshold()
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], shard_bytes)
    ):
        ids, counts = encode(tokenizer, docs["text"].to_pylist(), end_id)
        grammar, symbols, doc_symbols = compress(ids, counts)
        arrays = map(
            _to_byte_planes,
            (grammar.left, grammar.right, grammar.lengths, symbols, doc_symbols),
        )
        values = (
            partition_id,
            offset,
            len(ids),
            grammar.first_rule,
            docs["doc_id"].to_pylist(),
            *arrays,
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_SHARD_SCHEMA.names, values))], _SHARD_SCHEMA
        )
        offset += len(ids)


def _decompress_shards(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (shard,) in (
        batch[row : row + 1].to_pylist()
        for batch in batches
        for row in range(len(batch))
    ):
        left, right, lengths, symbols, doc_symbols = (
            _from_byte_planes(shard[name]) for name in _ARRAY_COLUMNS
        )
        grammar = Grammar(shard["first_rule"], left, right, lengths)
        doc_bounds = sizes_to_offsets(grammar.symbol_lengths[symbols])[
            sizes_to_offsets(doc_symbols)
        ]
        bounds = doc_bounds.clip(start - shard["start"], stop - shard["start"])
        ids = grammar.expand(symbols, bounds[0], bounds[-1]).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        ids_per_doc = [
            chunk.tobytes() for chunk in np.split(ids, bounds[1:-1] - bounds[0])
        ]
        values = (
            shard["doc_ids"],
            bounds[:-1] + shard["start"],
            np.diff(bounds),
            ids_per_doc,
        )
        yield to_record_batch(
            dict(zip(_DOCUMENT_SCHEMA.names, values)), _DOCUMENT_SCHEMA
        ).filter(np.diff(bounds) > 0)


def _raise_malloc_trim_threshold() -> None:
    """Allocate and free a large block so that glibc retains up to twice that much freed memory.

    This avoids on the order of a thousand page faults per shard.
    """
    np.empty(30 << 20, np.uint8)


def _to_byte_planes(numbers: np.ndarray) -> bytes:
    return (
        numbers.astype(TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, TOKEN_ID_DTYPE.itemsize)
        .tobytes("F")
    )


def _from_byte_planes(planes: bytes) -> np.ndarray:
    byte_matrix = np.frombuffer(planes, np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1)
    return np.frombuffer(byte_matrix.tobytes("F"), TOKEN_ID_DTYPE).astype(np.int64)

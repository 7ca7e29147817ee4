"""Pack documents into fixed-length sequences using sum-of-squares bin packing (Csirik et al., JACM 2006).

Let ``N(g)`` be the number of open sequences with room for exactly ``g`` more tokens. Each piece is placed to minimise
the sum of ``N(g)^2``. This keeps gaps of every size available, so later pieces can find an exact fit.
The original algorithm is online and may open a sequence just to create a gap. Here all pieces are known up front, so
they are placed longest first, and a new sequence is opened only when a piece fits in no existing one.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import Columns, expand
from trovemart.llm.tokens import encode, broadcast_tokenizer
from trovemart.llm.words import expand_ranges
from trovemart.sources.scratch import materialize_with_metrics

# Pieces are hash-partitioned into groups of about this size, each packed by one task. A group wastes little more
# than its last sequence, so larger groups bring negligible benefit.
PIECES_PER_GROUP = 20_000
_PIECE_ID_COLUMN = "_trovemart_piece"


def pack_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Split documents with :func:`split_documents` and pack the pieces with :func:`pack_pieces`."""
    return pack_pieces(
        split_documents(docs, capacity, end_id, tokenizer_path), capacity
    )


def split_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into pieces if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``. Only a document's first piece can be shorter than ``capacity``.
    ``ids`` are little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Rows with a null
    or duplicate id are processed normally, and extra columns are ignored.
    """
    split_batch = partial(
        _tokenize_and_split,
        broadcast_tokenizer(docs.sparkSession, tokenizer_path),
        capacity,
        end_id,
    )
    return expand(
        docs.select("doc_id", "text"),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = PIECES_PER_GROUP
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``doc_id`` and a ``length`` from 1 to ``capacity``.

    Packing uses only lengths, and full pieces skip the shuffle. Ties between gaps go to the tightest fit, and pieces
    of equal length are placed in ascending id order.
    """
    is_short = F.col("length") < capacity
    with_ids = pieces.drop("sequence_id", "offset").withColumn(
        _PIECE_ID_COLUMN, F.monotonically_increasing_id()
    )
    invalid_count = F.count("*") - F.count_if(F.col("length").between(1, capacity))
    with_ids, n_short, n_invalid = materialize_with_metrics(
        with_ids, F.count_if(is_short), invalid_count, codec="zstd"
    )
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}.")
    short_pieces = with_ids.filter(is_short)
    group_id = F.pmod(
        F.xxhash64(_PIECE_ID_COLUMN), F.lit(max(1, math.ceil(n_short / group_pieces)))
    )
    groups = short_pieces.select(
        group_id.alias("group"), _PIECE_ID_COLUMN, "doc_id", "length"
    ).groupBy("group")
    placements = groups.applyInArrow(
        lambda rows: _pack_group(rows, capacity),
        f"{_PIECE_ID_COLUMN} long, sequence_id long, offset long",
    )
    full_pieces = with_ids.filter(~is_short).withColumns(
        {"sequence_id": F.col(_PIECE_ID_COLUMN), "offset": F.lit(0).cast("long")}
    )
    return full_pieces.unionByName(
        short_pieces.join(placements, _PIECE_ID_COLUMN)
    ).drop(_PIECE_ID_COLUMN)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets`` per sequence. Offsets mark the boundaries for an attention mask."""
    pieces = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces")
    ids = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", ids, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def pack_by_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in order and return their sequence ids and offsets. A sequence's id is its first piece's index."""
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    sequence_ids, offsets = [], []
    for piece_index, length in enumerate(lengths):
        remainders = np.flatnonzero(gap_counts[length:])
        if len(remainders):
            # Incrementing a count n adds 2n + 1 to the sum; decrementing subtracts 2n - 1. Full sequences are excluded.
            cost_deltas = (2 * gap_counts[remainders] + 1) * (remainders > 0) - (
                2 * gap_counts[remainders + length] - 1
            )
            gap = int(remainders[cost_deltas.argmin()]) + length
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, sequence_id = capacity, piece_index
        gap_counts[gap - length] += 1
        sequences_by_gap[gap - length].append(sequence_id)
        sequence_ids.append(sequence_id)
        offsets.append(capacity - gap)
    return sequence_ids, offsets


def _tokenize_and_split(
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    texts: list[bytes],
    rows: pa.RecordBatch,
) -> Columns:
    ids, counts = encode(tokenizer, texts, end_id)
    n_pieces = -(-counts // capacity)
    doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
    piece_indices = expand_ranges(np.zeros_like(counts), n_pieces)
    ends = counts[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": ends - lengths,
        "length": lengths,
        "ids": [part.tobytes() for part in np.split(ids, np.cumsum(lengths)[:-1])],
    }


def _pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            ("doc_id", "ascending"),
            (_PIECE_ID_COLUMN, "ascending"),
        ]
    )
    first_piece_indices, offsets = pack_by_sum_of_squares(
        pieces["length"].to_pylist(), capacity
    )
    return pa.table(
        {
            _PIECE_ID_COLUMN: pieces[_PIECE_ID_COLUMN],
            "sequence_id": pieces[_PIECE_ID_COLUMN].take(first_piece_indices),
            "offset": offsets,
        }
    )

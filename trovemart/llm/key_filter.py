"""Bloom filter pre-filtering that keeps non-matching texts out of a join's shuffle.

Joining the corpus with a small subset of its rows would shuffle every text. A Bloom filter over the subset's keys
identifies rows that definitely do not match before the join. Each key sets three bits in one 64-bit word, so the filter
is a table of words that is probed with a broadcast join. Its size is capped regardless of the key count: beyond about
twenty million keys the false positive rate rises, but the join itself still determines which rows match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trovemart.llm.batches import ROW_KEY
from trovemart.sources.scratch import materialize

MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_KEYS_PER_TASK = 1 << 21
_WORD = "_trovemart_word"
_BITS = "_trovemart_bits"


def split_by_keys(
    docs: DataFrame, keys: DataFrame, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` by row key into possible matches and definite non-matches of the materialized ``keys``."""
    hash_expr = f"xxhash64({', '.join(ROW_KEY)})"
    n_keys = keys.count()
    n_words = min(n_keys // _KEYS_PER_WORD + 1, max_words)
    word_index = F.expr(f"pmod({hash_expr} >> 18, {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias(_WORD)).agg(
        F.bit_or(bitmask).alias(_BITS)
    )
    bloom_filter = materialize(bloom_filter.coalesce(n_keys // _KEYS_PER_TASK + 1))
    joined = docs.withColumn(_WORD, word_index).join(
        F.broadcast(bloom_filter), _WORD, "left"
    )
    may_match = F.col(_BITS).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(may_match).drop(_WORD, _BITS), joined.filter(~may_match).drop(
        _WORD, _BITS
    )

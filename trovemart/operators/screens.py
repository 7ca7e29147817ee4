"""Join prefilters that drop non-matching rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trovemart.operators.sizes import fits_broadcast
from trovemart.operators.skew import lookup_join

# The Bloom filter has at most this many 64-bit words regardless of key count, so it is safe to broadcast.
SCREEN_WORDS = 1 << 20


def prefilter_by_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left_semi",
) -> DataFrame:
    """Return a superset of the ``rows`` whose key is in ``lookup_df``, without shuffling them.

    With ``left_anti``, return the complement. If there are too many keys to broadcast, a Bloom filter is used instead.
    Its false positive rate grows as it fills, so an exact join must follow.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df.select(*keys)), keys, how).select(
            *rows.columns
        )
    # Equal values of different types hash differently, so cast the keys on both sides to the left side's types.
    cast_keys = ", ".join(
        f"try_cast({name} AS {dtype})" for name, dtype in rows.select(*keys).dtypes
    )
    word_index = f"pmod(xxhash64({cast_keys}), {SCREEN_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({cast_keys}), {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_df = lookup_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_df),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def selective_semi_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Run a ``left_semi`` :func:`lookup_join` where few rows match, prefiltering to reduce the shuffle."""
    candidates_df = (
        rows if fits_broadcast(lookup_df) else prefilter_by_keys(rows, lookup_df, on)
    )
    return lookup_join(candidates_df, lookup_df, on, "left_semi", where=where)

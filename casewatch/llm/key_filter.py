"""Bloom filtering to avoid shuffling unmatched rows when joining a table that is too large to broadcast."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from casewatch import workspace
from casewatch.llm.texts import temp_column_name
from casewatch.workspace import materialize

# Caps the filter at 16 MiB. The false positive rate degrades gradually, from 1 in 200 at 8 million keys to 1 in 6
# at 30 million. There are no false negatives.
MAX_SLOTS = 1 << 21

_KEYS_PER_SLOT = 4
_BITS_PER_KEY = 4


class KeyFilter:
    """A blocked Bloom filter. Each key sets bits in one 64-bit slot, so a membership test is a single broadcast join."""

    def __init__(self, keys: DataFrame):
        """Build the filter from a materialized, single-column DataFrame."""
        self._n_slots = min(keys.count() // _KEYS_PER_SLOT + 1, MAX_SLOTS)
        slot, bitmask = self._place(keys.columns[0])
        self._slots = materialize(
            keys.groupBy(slot.alias("slot")).agg(bit_or(bitmask).alias("bits"))
        )

    def suspects(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose key may be in the filter. `key_col` must have the same type as the filter's keys."""
        return self._join(df, key_col, "left_semi")

    def others(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of `suspects`."""
        return self._join(df, key_col, "left_anti")

    def _join(self, df: DataFrame, key_col: str, how: str) -> DataFrame:
        (slot, bitmask), temp_cols = self._place(key_col), (
            temp_column_name(),
            temp_column_name(),
        )
        might_contain = (col(temp_cols[0]) == slot) & (
            col(temp_cols[1]).bitwiseAND(bitmask) == bitmask
        )
        return df.join(broadcast(self._slots.toDF(*temp_cols)), might_contain, how)

    def _place(self, key_col: str) -> tuple[Column, Column]:
        bits = (
            expr(f"shiftleft(1L, int((xxhash64(`{key_col}`) >> {6 * i}) & 63))")
            for i in range(_BITS_PER_KEY)
        )
        slot = shiftrightunsigned(xxhash64(key_col), 6 * _BITS_PER_KEY) % self._n_slots
        return slot, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def join_with_bloom_filter(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Perform a left, left_semi or left_anti join on the first column of `right`.

    `right` should be a narrow, materialized table that few rows match. It is broadcast if it is small enough.
    Otherwise, rows rejected by a Bloom filter on its keys bypass the shuffle.
    """
    join_key = right.columns[0]
    if right.count() <= workspace.MAX_BROADCAST_ROWS:
        return left.join(broadcast(right), join_key, how)
    bloom_filter = KeyFilter(right.select(join_key))
    joined = bloom_filter.suspects(left, join_key).join(
        right.hint("merge"), join_key, how
    )
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(
            bloom_filter.others(left, join_key), allowMissingColumns=True
        )
    )

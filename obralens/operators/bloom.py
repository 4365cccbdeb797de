"""A split-block Bloom filter stored as a bounded-size table (Putze, Sanders and Singler, 2007).

A key's hash selects one block (a table row) and sets one bit in each of that block's 64-bit words.
"""

import math
import operator
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from obralens.sources.storage import checkpoint_reliably

WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))

# Memory footprint of one block in the broadcast table.
BLOCK_BYTES = 40 + 8 * len(WORD_COLUMNS)

# These loads give false positive rates of about 0.1% and 30%, respectively.
KEYS_PER_BLOCK, MAX_KEYS_PER_BLOCK = 32, 128


class BloomSplit(NamedTuple):
    """Rows that may match a key (`suspect`) and rows that definitely do not (`clear`)."""

    suspect: DataFrame
    clear: DataFrame


def build_bloom_splitter(
    keys: DataFrame, max_bytes: int
) -> Callable[[DataFrame], BloomSplit]:
    """Return a function that splits a DataFrame by Bloom filter membership, without a shuffle.

    The DataFrame must have the columns of `keys`. Null is treated as a regular key. If there are
    too many keys for a filter of `max_bytes`, nothing is broadcast and every row is a possible
    match. `keys` is read twice, so it should already be materialised.
    """
    n_keys = max(keys.count(), 1)
    n_blocks = min(math.ceil(n_keys / KEYS_PER_BLOCK), max_bytes // BLOCK_BYTES)
    if n_keys > n_blocks * MAX_KEYS_PER_BLOCK:
        return lambda df: BloomSplit(df, df.limit(0))

    # Cast to the key types, because equal values of different types hash differently.
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    block_id = pmod(key_hash, n_blocks)
    masks = {
        word: _bit_mask(shiftright(xxhash64(key_hash), 6 * i))
        for i, word in enumerate(WORD_COLUMNS)
    }
    word_aggs = (bit_or(mask).alias(word) for word, mask in masks.items())
    blocks = checkpoint_reliably(keys.groupBy(block_id.alias("_block")).agg(*word_aggs))
    might_contain = reduce(
        operator.and_, (col(word).bitwiseAND(masks[word]) != 0 for word in WORD_COLUMNS)
    )

    def split_by_membership(df: DataFrame) -> BloomSplit:
        joined_df = df.join(broadcast(blocks), block_id == col("_block"), "left")
        splits = joined_df.where(might_contain), joined_df.where(
            ~might_contain.eqNullSafe(True)
        )
        return BloomSplit(*(split.drop(*blocks.columns) for split in splits))

    return split_by_membership


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the index given by the low six bits of `value`."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )

"""A Bloom filter stored as a DataFrame, so that it can exceed a single machine's memory.

This is a split-block filter (Putze, Sanders and Singler, 2007): a value sets one bit in each word of a single block.
Each block is a row, so building is an aggregation and probing is a join on the block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.hashing import bit_mask

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_bloom_filter(
    df: DataFrame, column: str, bits_per_value: int = 20
) -> DataFrame:
    """Build a filter of a column's non-null values. 20 bits per value give a false positive rate of about 0.03%."""
    values_df = df.select(column).dropna()
    [distinct_count] = values_df.agg(F.approx_count_distinct(column)).first()
    block_count = F.lit(1 + distinct_count * bits_per_value // _BLOCK_BITS).cast("long")
    by_block = values_df.groupBy(_block(column, block_count).alias("block"))
    return by_block.agg(
        *[F.bit_or(_hash_bit_mask(column, word)).alias(word) for word in _WORD_COLUMNS],
        block_count.alias("block_count"),
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_df: DataFrame, output_column: str
) -> DataFrame:
    """Add a boolean column for whether each row's value might be in the filter. There are no false negatives.

    The column must have the type that the filter was built from, and each value should occur in few rows.
    """
    first_block = bloom_df.select("block_count").first()
    if first_block is None:
        return df.withColumn(output_column, F.lit(False))
    might_contain = F.col(column).isNotNull()
    for word in _WORD_COLUMNS:
        might_contain &= F.col(word).bitwiseAND(_hash_bit_mask(column, word)) != 0
    keyed_df = df.withColumn("block", _block(column, F.lit(first_block.block_count)))
    return keyed_df.join(bloom_df, "block", "left").select(
        *df.columns, F.coalesce(might_contain, F.lit(False)).alias(output_column)
    )


def _block(column: str, block_count: Column) -> Column:
    return F.pmod(F.xxhash64(column), block_count)


def _hash_bit_mask(column: str, word: str) -> Column:
    return bit_mask(F.xxhash64(column, F.lit(word)))

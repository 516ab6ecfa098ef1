"""Skew detection and quantile-based range bucketing."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import get_shuffle_partitions

BLOCKS_PER_TASK = 4
MAX_BLOCKS = 4096

_EXACT_DOUBLE_LIMIT = 2**53
_MERGE_GROUPS = 256


@dataclass(frozen=True)
class ColumnDistribution:
    """Approximate distribution of a numeric column. The size of both lists is bounded by ``MAX_BLOCKS``.

    ``cuts`` are split points that divide the rows into blocks of roughly equal size. ``hot`` lists the values that
    each account for about one block or more.
    """

    cuts: list[float]
    hot: list[int]


def estimate_distributions(
    df: DataFrame, columns: Sequence[Column]
) -> list[ColumnDistribution]:
    """Estimate quantiles of numeric columns in one pass with KLL sketches. Values spanning several quantiles are hot."""
    num_blocks = min(
        MAX_BLOCKS, BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    )
    sketch_cols = [f"sketch_{index}" for index in range(len(columns))]
    accuracy = max(200, 8 * num_blocks)
    sketches = [
        F.kll_sketch_agg_double(column.cast("double"), accuracy) for column in columns
    ]
    # Merge in two stages so that no single task receives a sketch from every partition.
    merged_df = (
        df.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(*sketches)
        .toDF("group", *sketch_cols)
    )
    merged_df = merged_df.agg(
        *[F.kll_merge_agg_double(name, accuracy).alias(name) for name in sketch_cols]
    )
    ranks = F.expr(
        f"array({', '.join(f'{step / num_blocks}D' for step in range(num_blocks + 1))})"
    )
    quantiles = merged_df.select(
        *[
            F.when(
                F.kll_sketch_get_n_double(name) > 0,
                F.kll_sketch_get_quantile_double(name, ranks),
            )
            for name in sketch_cols
        ]
    ).first()
    return [
        ColumnDistribution(
            cuts=sorted(value_counts),
            hot=[
                int(value)
                for value, count in value_counts.items()
                if count > 1 and abs(value) < _EXACT_DOUBLE_LIMIT
            ],
        )
        for value_counts in map(Counter, quantiles)
    ]


def key_hash(keys: Sequence[str]) -> Column:
    """Hash a composite key to one integer. Collisions are harmless: colliding keys are just treated as equally hot."""
    return F.hash(*keys) if keys else F.lit(0)


def with_bucket(
    df: DataFrame, value: Column, split_points: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index: the number of ascending ``split_points`` at or below ``value``, via binary search in the JVM."""
    if not split_points:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *map(float, split_points), float("inf")],
        inputCol="_value",
        outputCol="_found",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value.cast("double")))
    return bucketed_df.select(
        *df.columns, F.col("_found").cast("int").alias(output_col)
    )

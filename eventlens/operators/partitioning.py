"""Feed unions and hash partitioning by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.rows import union_by_name

SLICE_NO = "slice_no"


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union two or more batch or streaming DataFrames with the same schema, adding the source name as ``feed``.

    Mismatched column types are rejected because Spark would silently widen them.
    """
    if len(feeds) < 2:
        raise ValueError("a union needs at least two feeds")
    (first_name, first_df), *other_feeds = feeds.items()
    for name, df in other_feeds:
        if dict(df.dtypes) != dict(first_df.dtypes):
            raise TypeError(
                f"feed {name!r} has columns {df.dtypes}, but feed {first_name!r} has {first_df.dtypes}"
            )
    return union_by_name(
        *[df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()]
    )


def with_slice_number(df: DataFrame, keys: Sequence[str], num_slices: int) -> DataFrame:
    """Add ``slice_no``, a hash bucket of the key, for use as the partition column of a write.

    Each task writes its own rows to every slice directory, so there is no shuffle and hot keys cause no stragglers.
    """
    if num_slices < 1:
        raise ValueError(f"there must be at least one slice, got {num_slices}")
    return df.withColumn(
        SLICE_NO, F.pmod(F.xxhash64(*keys), F.lit(num_slices)).cast("int")
    )

"""Seeded, uniform shuffle of a corpus too large for one machine, split into shards with balanced row counts.

The first pass partitions rows by a seeded hash into buckets that fit in task memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniform random permutation (Rao, 1961; Sandelius, 1962).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath, materialize
from eventlens.llm.arrays import draw, mix64
from eventlens.llm.corpus import text_or_empty
from eventlens.operators.joins import LookupTable
from eventlens.operators.measures import total
from eventlens.operators.ordered import with_running_aggregates, with_row_number

_ROW_OVERHEAD_BYTES = 128


def shuffle_into_shards(
    docs: DataFrame, shards: int = 8, seed: int = 0, bucket_bytes: int = 8 << 20
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` in that shard, consecutive from 0. Shard sizes differ by at most one.

    The order depends only on the ids, texts, ``seed`` and ``bucket_bytes``, not on file layout, partitioning or
    retries. The bucket count scales with the corpus so that each bucket holds about ``bucket_bytes`` of text.

    Rows with a null id or text, and rows with the same id and text, are shuffled like any others. Existing ``shard``
    and ``slot`` columns are replaced; other columns pass through unchanged. Empty input produces empty output. With
    fewer rows than shards, the last shards are empty.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError(
            f"shards and bucket_bytes must be positive, got {shards} and {bucket_bytes}"
        )
    rows = docs.drop("shard", "slot").select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        (F.octet_length(text_or_empty()) + _ROW_OVERHEAD_BYTES).alias("bytes"),
        F.struct("*").alias("row"),
    )
    rows, shuffle_keys = _with_distinct_shuffle_keys(rows)
    num_rows, total_bytes = shuffle_keys.agg(F.count("*"), F.sum("bytes")).first()
    bucket = F.pmod(
        "draw", F.lit(max(1, math.ceil((total_bytes or 0) / bucket_bytes)))
    ).alias("bucket")
    end_offsets = with_running_aggregates(
        materialize(shuffle_keys.groupBy(bucket).count()),
        [],
        ["bucket"],
        {"end": total(F.col("count"))},
    )

    def shuffle_bucket(bucket_rows: pa.Table, bucket_end: pa.Table) -> pa.Table:
        start_offset = bucket_end["end"][0].as_py() - len(bucket_rows)
        # Sort first so that the result does not depend on the input row order.
        order = _fisher_yates(
            pc.sort_indices(bucket_rows["draw"]).to_pylist(), seed, start_offset
        )
        shard, slot = _assign_shard_slots(
            start_offset + np.arange(len(order)), num_rows, shards
        )
        return pa.table(
            {
                "row": bucket_rows["row"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = rows.select(
        "row", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot")
    ).schema.toNullable()
    buckets = rows.select(bucket, "draw", "row").groupBy("bucket")
    buckets = buckets.cogroup(end_offsets.select("bucket", "end").groupBy("bucket"))
    return buckets.applyInArrow(shuffle_bucket, schema).select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame, output: HadoopPath, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Write the result of :func:`shuffle_into_shards` as Parquet partitioned by ``shard``, and read it back.

    ``output`` must not exist. Each file holds whole shuffled buckets, so it can be streamed as is; ``slot`` gives the
    exact order.
    """
    if output.exists():
        raise FileExistsError(
            f"{output} exists; shards are only written to a new folder"
        )
    shuffled = shuffle_into_shards(docs, shards, seed)
    writer = (
        shuffled.sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("compression", "zstd")
    )
    output.publish(writer.parquet)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(output.path)


def _with_distinct_shuffle_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate shuffle keys with a row number to avoid bucket skew. Return the rows with and without payload."""
    shuffle_keys = materialize(rows.drop("row"))
    duplicate_keys = LookupTable(
        shuffle_keys.groupBy("draw").count().filter(F.col("count") > 1), ["draw"]
    )
    if not duplicate_keys.count:
        return rows, shuffle_keys
    rows_with_id = materialize(rows.withColumn("tag", F.monotonically_increasing_id()))
    joined = duplicate_keys.join(rows_with_id, "left", ["tag"])
    duplicates = with_row_number(
        joined.filter(F.col("count").isNotNull()), ["draw"], ["tag"], "number"
    )
    salted = duplicates.withColumn("draw", F.xxhash64("draw", "number")).select(
        *rows.columns
    )
    rows = (
        joined.filter(F.col("count").isNull())
        .select(*rows.columns)
        .union(materialize(salted))
    )
    return rows, rows.drop("row")


def _fisher_yates(items: list[int], seed: int, stream: int) -> list[int]:
    indices = np.arange(len(items), dtype=np.uint64)
    stream_seed = draw(
        mix64(np.array([seed], np.int64).view(np.uint64)), np.array([stream])
    )
    swap_indices = (draw(stream_seed, indices) % (indices + 1)).tolist()
    for i in reversed(range(len(items))):
        items[i], items[swap_indices[i]] = items[swap_indices[i]], items[i]
    return items


def _assign_shard_slots(
    positions: np.ndarray, num_rows: int, shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global row positions to a shard and slot. Remainder rows go to the first shards, one each."""
    shard_ids = np.arange(shards)
    shard_starts = shard_ids * (num_rows // shards) + np.minimum(
        shard_ids, num_rows % shards
    )
    shard = np.searchsorted(shard_starts, positions, "right") - 1
    return shard, positions - shard_starts[shard]

"""Helpers for reading corpus tables and joining operator results back to documents.

A document has a ``doc_id`` and a ``text``, both of which may be null or duplicated. Results that depend only on the
text are therefore keyed by its digest, so all duplicates of a text share one result row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.arrays import slice_batches
from eventlens.llm.shipping import ship_library
from eventlens.operators.joins import LookupTable
from eventlens.operators.rows import unique_column_name


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``tables_dir`` with its stored schema, and ship this library to the executors."""
    ship_library(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, a compact key to shuffle in place of the full text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def make_sliced_arrow_udf(
    func: Callable[..., pa.Array], result_type: str, slice_bytes: int
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF. Each call gets at most ``slice_bytes``, or a single oversized row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield func(*batch.columns)

    udf = F.arrow_udf(apply, result_type)
    return lambda *columns: udf(
        F.struct(*[column.alias(f"input_{i}") for i, column in enumerate(columns)])
    )


def join_by_digest(
    docs: DataFrame, results_df: DataFrame, column: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Left join ``column`` from ``results_df``, which has one row per text ``digest``. Unmatched documents get null.

    An existing column of that name in ``docs`` is replaced. Documents are shuffled only if the results are too large
    to broadcast, in which case duplicates of a frequent text are spread across all tasks to avoid skew.
    """
    join_key = unique_column_name(docs, "_digest")
    lookup = LookupTable(
        results_df.select(F.col("digest").alias(join_key), column),
        [join_key],
        extra_bytes,
    )
    return lookup.join(
        docs.drop(column).withColumn(join_key, text_digest(text_or_empty())),
        "left",
        ["doc_id"],
    ).drop(join_key)

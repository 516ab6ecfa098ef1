"""Readers for plain text files, with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.tables import path_to_glob

LINE_ORIGIN_COL = "line_origin"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_name``, ``line`` and the split metadata :func:`number_lines` uses to assign ``seq``."""
    return _with_line_origin(spark.read.text(path))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive. The job assigns ``seq`` in each micro-batch."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_line_origin(reader.text(path_to_glob(path)))


def number_lines(lines: DataFrame, first_seq: int = 1) -> DataFrame:
    """Replace ``line_origin`` with ``seq``, ordered by file modification time, path and position in the file.

    The input must not have been shuffled. A task reads a file split sequentially, so a line's position in its split is
    deterministic across retries. Only the split sizes (one row per split) are sorted. Input that already has a ``seq``
    column is returned unchanged.
    """
    if "seq" in lines.columns:
        return lines
    indexed_df = lines.withColumn("_row", F.monotonically_increasing_id())
    splits_df = indexed_df.groupBy(LINE_ORIGIN_COL).agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_size")
    )
    preceding_line_count = F.sum("_size").over(Window.orderBy(LINE_ORIGIN_COL)) - F.col(
        "_size"
    )
    offsets_df = splits_df.select(
        LINE_ORIGIN_COL,
        (preceding_line_count + first_seq - F.col("_first_row")).alias("_shift"),
    )
    output_cols = [name for name in lines.columns if name != LINE_ORIGIN_COL]
    return indexed_df.join(offsets_df, LINE_ORIGIN_COL).select(
        (F.col("_row") + F.col("_shift")).alias("seq"), *output_cols
    )


def _with_line_origin(text_df: DataFrame) -> DataFrame:
    split_metadata = F.struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return text_df.select(
        split_metadata.alias(LINE_ORIGIN_COL),
        "_metadata.file_name",
        F.col("value").alias("line"),
    )

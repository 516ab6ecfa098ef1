"""Entry points that run the text jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.functions.text import leading_token, tokens
from eventlens.operators.callbacks import filter_column, flat_map_column, map_column
from eventlens.plans.text import words
from eventlens.sources.tables import read_table, stream_table

EXCLUDED_SUFFIX = "scala"


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each word."""
    return words.count_words(
        read_table(spark, tables_dir, "text_lines"), create_scratch_dir(spark)
    )


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the running count of each word at every occurrence."""
    return words.trace_word_counts(
        stream_table(spark, tables_dir, "text_lines"), create_scratch_dir(spark)
    ).read()


def first_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first token of each line."""
    return map_column(
        read_table(spark, tables_dir, "text_lines"), "line", leading_token, "token"
    )


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each line into tokens and return them with their positions."""
    return flat_map_column(
        read_table(spark, tables_dir, "text_lines"), "line", tokens, "token", "token_no"
    )


def filter_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lines that do not end with ``EXCLUDED_SUFFIX``."""
    return filter_column(
        read_table(spark, tables_dir, "text_lines"),
        "line",
        lambda line: ~line.endswith(EXCLUDED_SUFFIX),
    )

"""Row-level helpers for both batch and streaming DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import get_shuffle_partitions


def filter_not_null(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any of ``required_cols``. Unlike ``dropna``, this is pushed down to the file scan."""
    for name in required_cols:
        df = df.filter(F.col(name).isNotNull())
    return df


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a single-row generator so that downstream filters do not recompute them."""
    struct_col = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct_col)))


def union_by_name(*dfs: DataFrame | None) -> DataFrame:
    """Union DataFrames by column name, skipping ``None`` arguments and filling missing columns with null."""
    present_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to an explicit partition count before an explode, since AQE would coalesce the small input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it differs from every column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name

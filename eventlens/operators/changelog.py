"""Changelogs that represent an updating result as rows flagged as additions or retractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_ADD = "is_add"


def to_changelog(df: DataFrame) -> DataFrame:
    """Return a changelog with every row of ``df`` flagged as an addition."""
    return df.select(F.lit(True).alias(IS_ADD), "*")


def compute_changelog(old_df: DataFrame | None, new_df: DataFrame) -> DataFrame:
    """Return the minimal changelog between two snapshots of distinct rows. Compares whole rows in one shuffle."""
    if old_df is None:
        return to_changelog(new_df)
    return _net(
        to_changelog(new_df).unionByName(old_df.withColumn(IS_ADD, F.lit(False)))
    )


def replay_changelog(changelog_df: DataFrame) -> DataFrame:
    """Return the rows left after applying all changes. A log only retracts rows it added, so order does not matter."""
    return _net(changelog_df).filter(F.col(IS_ADD)).drop(IS_ADD)


def _net(changelog_df: DataFrame) -> DataFrame:
    """Compute net changes by cancelling out additions and retractions of identical rows."""
    columns = [name for name in changelog_df.columns if name != IS_ADD]
    net_df = changelog_df.groupBy(*columns).agg(
        F.sum(F.when(F.col(IS_ADD), 1).otherwise(-1)).alias("_net")
    )
    return net_df.filter(F.col("_net") != 0).select(
        (F.col("_net") > 0).alias(IS_ADD), *columns
    )

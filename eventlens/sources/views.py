"""Exposing a feed to SQL."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_temp_view(
    rows: DataFrame,
    name: str,
    columns: Sequence[str],
    watermark_delay: str | None = None,
) -> DataFrame:
    """Register some columns of a table or stream as a temporary view, with ``epoch_s`` as the timestamp ``ts``.

    A ``watermark_delay`` lets SQL over a stream emit each window once, in append mode.
    """
    view = rows.select(*columns, F.timestamp_seconds("epoch_s").alias("ts"))
    if watermark_delay is not None:
        view = view.withWatermark("ts", watermark_delay)
    view.createOrReplaceTempView(name)
    return view


def run_sql_on_view(
    statement: str, name: str, view: DataFrame, **parameters: Any
) -> DataFrame:
    """Run a statement with ``name`` bound to this very view, even if another job has since registered its own."""
    bound = f"WITH {name} AS (SELECT * FROM {{view}}) SELECT * FROM ({statement})"
    return view.sparkSession.sql(bound, args=parameters, view=view)

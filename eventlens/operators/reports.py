"""Plain-text reports, one per window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import format_utc_timestamp
from eventlens.operators.ranking import RANK
from eventlens.operators.windows import WINDOW_END

# Header and footer of a report block, and the format of one ranking line.
REPORT_HEADER = "=======================\n"
REPORT_FOOTER = "======================\n\n"
RANKING_LINE_FORMAT = "No %d: %s = %s %s = %d\n"


def format_report_block(body: Column, window_label: str) -> Column:
    """Wrap ``body`` in the report header, including the window end time, and the footer."""
    heading = F.concat(
        F.lit(f"{REPORT_HEADER}{window_label} "),
        format_utc_timestamp(F.col(WINDOW_END)),
        F.lit("\n"),
    )
    return F.concat(heading, body, F.lit(REPORT_FOOTER))


def build_ranking_reports(
    ranking_df: DataFrame, key: str, labels: Sequence[str]
) -> DataFrame:
    """Build one ``report`` per window, with one line per rank. ``labels`` holds the window, key and count labels."""
    window_label, key_label, count_label = labels
    line = F.format_string(
        RANKING_LINE_FORMAT,
        RANK,
        F.lit(key_label),
        F.col(key).cast("string"),
        F.lit(count_label),
        "cnt",
    )
    lines_df = ranking_df.groupBy(WINDOW_END).agg(
        F.collect_list(F.struct(RANK, line.alias("line"))).alias("places")
    )
    body = F.array_join(F.sort_array("places")["line"], "")
    return lines_df.select(
        WINDOW_END, format_report_block(body, window_label).alias("report")
    )

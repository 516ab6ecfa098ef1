"""Event-time sessionization of shop clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.folders import HadoopPath
from eventlens.functions.time import duration_ms, seconds_to_ms
from eventlens.operators.measures import row_count
from eventlens.operators.rows import filter_not_null
from eventlens.sources.clicks import is_buy, is_view
from eventlens.streaming.microbatch import AVAILABLE_NOW, Trigger, run_stream
from eventlens.streaming.sessions import SessionTable


def track_user_sessions(
    clicks: DataFrame,
    output: HadoopPath,
    *,
    gap: str = "10 minutes",
    trigger: Trigger = AVAILABLE_NOW,
) -> SessionTable:
    """Maintain user sessions in the table ``sessions``. A session ends when the user is idle for longer than ``gap``."""
    measures = {
        "event_count": row_count(),
        "views": row_count(is_view()),
        "buys": row_count(is_buy()),
    }
    sessions_table = SessionTable(
        output / "sessions", ["user_id"], duration_ms(gap), "ms", measures
    )
    stream_df = filter_not_null(clicks, "user_id", "epoch_s").select(
        "user_id", "epoch_s", "behavior"
    )
    run_stream(
        stream_df,
        output,
        lambda batch: sessions_table.add(batch, seconds_to_ms()),
        trigger,
    )
    return sessions_table

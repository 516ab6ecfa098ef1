"""Text export for batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.folders import HadoopPath
from eventlens.sinks.text import TextSink
from eventlens.streaming.microbatch import AVAILABLE_NOW, Trigger, run_stream


def export_text(
    rows: DataFrame,
    output: HadoopPath,
    *,
    label: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> TextSink:
    """Write batch or streaming rows to the ``lines`` subdirectory as ``label> a,b,c``. Reruns are idempotent."""
    sink = TextSink(output / "lines")
    if rows.isStreaming:
        run_stream(
            rows,
            output,
            lambda batch: sink.append_rows(batch.rows, batch.id, label),
            trigger,
        )
    else:
        sink.write_once(rows, label)
    return sink

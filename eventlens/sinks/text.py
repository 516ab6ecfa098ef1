"""Text sink for labelled row exports and report blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import BatchDirectories, HadoopPath
from eventlens.functions.text import format_line
from eventlens.operators.windows import WINDOW_END
from eventlens.sinks.tables import require_same_rows


class TextSink:
    """A sink that writes UTF-8 text files to one subdirectory per batch. Writes are idempotent per batch ID."""

    def __init__(self, path: HadoopPath):
        self.folder = path
        self._batches = BatchDirectories(path)

    def append_rows(
        self, df: DataFrame, batch_id: int, label: str | None = None
    ) -> None:
        """Write each row as one line of comma-separated values, prefixed with an optional label."""
        self._batches.publish(batch_id, _format_lines(df, label).write.text)

    def write_once(self, df: DataFrame, label: str | None = None) -> None:
        """Write a DataFrame as the only batch. Raises ``FileExistsError`` if the existing output differs."""
        if self._batches.ids():
            require_same_rows(self.folder, self.read(), _format_lines(df, label))
        self.append_rows(df, 0, label)

    def append_reports(self, reports_df: DataFrame, batch_id: int) -> None:
        """Write the ``report`` blocks so that reading the files in name order yields them in window order."""
        without_trailing_newline = F.left("report", F.length("report") - 1)
        self._batches.publish(
            batch_id,
            reports_df.orderBy(WINDOW_END).select(without_trailing_newline).write.text,
        )

    def read(self) -> DataFrame:
        """Read all written lines into a single ``line`` column."""
        text_df = self.folder.spark.read.option("recursiveFileLookup", "true").text(
            self.folder.path
        )
        return text_df.select(F.col("value").alias("line"))


def _format_lines(df: DataFrame, label: str | None) -> DataFrame:
    return df.select(
        format_line([df[index] for index in range(len(df.columns))], label)
    )

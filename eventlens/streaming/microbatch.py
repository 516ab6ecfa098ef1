"""Run a streaming job by applying a handler to each micro-batch.

Structured Streaming determines batch boundaries and replays an uncommitted batch after a restart. A job achieves
exactly-once semantics by tagging every write with the batch id and reading only the state of earlier batches. State is
stored as plain Parquet, so it is updated by joins and aggregations that distribute hot keys as in any batch query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventlens.folders import BatchDirectories, HadoopPath, releasing_scratch
from eventlens.session import setting
from eventlens.sinks.tables import AppendTable, BucketedTable, KeyedTable
from eventlens.sources.records import REASON_COL
from eventlens.sources.text import LINE_ORIGIN_COL, number_lines

OUT_OF_ORDER_TABLE = "quarantine_out_of_order"

# These apply to the stream's private session only.
_BATCH_SETTINGS = {
    # Spark disables AQE for stateful streams, but each micro-batch is processed as a regular batch query.
    "spark.sql.adaptive.enabled": "true",
    # Otherwise a cached result is written as one small file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_CHANGED_ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class Trigger:
    """Trigger configuration for a streaming job.

    With an ``interval``, the job polls until stopped. Without one, it processes the available data and returns. If
    ``ends_input`` is also set, all windows close, all deadlines expire, and the job rejects any further input.

    A job that depends on arrival order fails on rows that arrive after a batch with a greater ``seq``. With
    ``quarantine_out_of_order``, it appends them to the table of that name and continues.
    """

    interval: str | None = None
    ends_input: bool = False
    quarantine_out_of_order: bool = False

    def __post_init__(self) -> None:
        if self.interval and self.ends_input:
            raise ValueError(
                "a job that keeps polling never reaches the end of its input"
            )

    def run(self, writer: DataStreamWriter, output: HadoopPath) -> None:
        """Run a query until it terminates. The checkpoint is stored under ``output`` so the two always match."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger_options).start(
            checkpointLocation=f"{output}/_checkpoint"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


AVAILABLE_NOW = Trigger()
AVAILABLE_NOW_AND_FINALIZE = Trigger(ends_input=True)


class FeedOrderError(ValueError):
    """Raised when rows arrive after rows with a greater ``seq``, or after the input was marked as ended."""


class JobState:
    """The state tables for one run of a job."""

    def __init__(self, state_dir: HadoopPath):
        self.folder = state_dir
        self.progress = BatchDirectories(state_dir / "progress")
        self._carried: dict[str, AppendTable] = {}
        self._keyed: dict[str, KeyedTable] = {}

    def carried(self, name: str) -> AppendTable:
        """Return a carry-over state table, in which the latest batch supersedes earlier ones."""
        return self._carried.setdefault(name, AppendTable(self.folder / name))

    def keyed(
        self, name: str, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table with one row per key, for state that outlives any window. Hash-bucketed by default."""
        table_dir = self.folder / name
        table = (
            KeyedTable(table_dir, keys, partition_by)
            if partition_by
            else BucketedTable(table_dir, keys)
        )
        return self._keyed.setdefault(name, table)

    def commit(self, batch_id: int, progress: dict[str, Any]) -> None:
        """Commit a batch and release the state that was only needed to replay it."""
        self.progress.publish_json(batch_id, progress)
        for batch_dirs in (
            self.progress,
            *(table.batches for table in self._carried.values()),
        ):
            batch_dirs.release(before=batch_id)


@dataclass
class MicroBatch:
    """A single micro-batch of a job. End of input is signalled by a final empty batch.

    ``progress`` holds small JSON values, such as the watermark, and is passed on to the next batch.
    """

    id: int
    rows: DataFrame
    ends_input: bool
    output: HadoopPath
    state: JobState
    progress: dict[str, Any]
    cleanup: ExitStack
    seq_before: int | None
    trigger: Trigger

    def is_new(self, seq: Column) -> Column:
        """Return whether ``seq`` belongs to this batch rather than an earlier one, for jobs run in ``seq`` order."""
        return F.lit(True) if self.seq_before is None else seq > self.seq_before

    def without_out_of_order(self, df: DataFrame) -> DataFrame:
        """Quarantine out-of-order rows, if the trigger enables it, and return the remaining rows."""
        if (
            not self.trigger.quarantine_out_of_order
            or self.seq_before is None
            or self.ends_input
        ):
            return df
        AppendTable(self.output / OUT_OF_ORDER_TABLE).append(
            df.filter(~self.is_new(F.col("seq"))), self.id
        )
        return df.filter(self.is_new(F.col("seq")))

    def check_order(self, first_seq: int | None, last_seq: int | None) -> None:
        """Validate that the ``seq`` range follows those of earlier batches, and record its upper bound."""
        if first_seq is None:
            return
        if self.seq_before is not None and first_seq <= self.seq_before:
            raise FeedOrderError(
                f"batch {self.id} starts at seq {first_seq}, but {self.seq_before} was already read; "
                "resume with quarantine_out_of_order to set such rows aside"
            )
        self.progress["last_seq"] = last_seq

    def pin(self, **settings: Any) -> None:
        """Record the settings that the state depends on, and raise if they differ from those of earlier batches."""
        _validate_pinned_settings(
            self.output, self.progress.setdefault("settings", {}), settings
        )

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist a DataFrame shared by several outputs until the batch completes."""
        self.cleanup.callback(df.unpersist)
        return df.persist()

    def carried(self, name: str) -> DataFrame | None:
        """Return the rows carried over from the previous batch, or None in the first batch."""
        table = self.state.carried(name)
        return table.read(self.id - 1) if self.id else None

    def carry(self, name: str, df: DataFrame) -> None:
        """Replace the rows carried over to the next batch. A job that uses this must call it in every batch."""
        if not self.ends_input:
            self.state.carried(name).append(df, self.id)


def pin_settings(output: HadoopPath, **settings: Any) -> None:
    """Like :meth:`MicroBatch.pin`, but called before the stream starts, for settings that affect Spark's state store."""
    settings_path = output / "_state" / "settings.json"
    settings_path.publish_json({name: repr(value) for name, value in settings.items()})
    _validate_pinned_settings(output, settings_path.read_json(), settings)


def run_stream(
    stream: DataFrame,
    output: HadoopPath,
    batch_handler: Callable[[MicroBatch], None],
    trigger: Trigger,
    *,
    stateful: bool = False,
    in_seq_order: bool = False,
    waits_for_time: bool = False,
) -> None:
    """Call ``batch_handler`` once per micro-batch, resuming from the checkpoint under ``output``.

    A ``stateful`` stream uses Spark's state store, and its batches contain the updated rows. ``in_seq_order`` makes
    out-of-order batches an error; event-time windows run that check themselves while computing the watermark. Set
    ``waits_for_time`` for a job that buffers results, so that it receives a final empty batch at end of input.
    """
    state = JobState(output / "_state")
    errors: list[Exception] = []

    def process_batch(
        batch_df: DataFrame, batch_id: int, ends_input: bool = False
    ) -> None:
        committed_ids = state.progress.ids()
        progress = (
            state.progress[committed_ids[-1]].read_json() if committed_ids else {}
        )
        if progress.get("input_ended"):
            if ends_input:
                return
            raise FeedOrderError(
                f"the input of {output} has ended; use a new output for further rows"
            )
        with releasing_scratch(), ExitStack() as cleanup:
            if not ends_input:
                for key, value in _BATCH_SETTINGS.items():
                    cleanup.enter_context(setting(batch_df.sparkSession, key, value))
            prev_seq = progress.get("last_seq")
            batch = MicroBatch(
                batch_id,
                batch_df,
                ends_input,
                output,
                state,
                progress,
                cleanup,
                prev_seq,
                trigger,
            )
            _prepare_batch(batch, stateful)
            validate_order = in_seq_order and batch_id not in committed_ids
            if (stateful or validate_order) and not ends_input:
                _tune_and_validate_batch(batch, stateful, validate_order)
            if batch_id not in committed_ids:
                batch_handler(batch)
                state.commit(batch_id, {**progress, "input_ended": ends_input})

    def process_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except Exception as exc:
            errors.append(exc)
            raise

    writer = stream.writeStream.outputMode("update" if stateful else "append")
    try:
        trigger.run(writer.foreachBatch(process_and_capture_error), output)
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    if waits_for_time and trigger.ends_input:
        empty_df = stream.sparkSession.createDataFrame([], stream.schema).limit(0)
        process_batch(
            empty_df, max(state.progress.ids(), default=-1) + 1, ends_input=True
        )


def _prepare_batch(batch: MicroBatch, stateful: bool) -> None:
    """Cache the batch if it is expensive to recompute, and number its lines if it comes from text files.

    Stored columns are cheaper to rescan than to cache.
    """
    columns = batch.rows.columns
    if not batch.ends_input and (
        stateful or REASON_COL in columns or LINE_ORIGIN_COL in columns
    ):
        # After a sort-based aggregate, Spark 4.1 can only cache a batch if a projection is added on top.
        batch.rows = batch.cache(batch.rows.withColumn("_batch", F.lit(batch.id))).drop(
            "_batch"
        )
    if LINE_ORIGIN_COL in columns:
        line_offset = batch.progress.get("lines", 0)
        batch.progress["lines"] = line_offset + batch.rows.count()
        batch.rows = number_lines(batch.rows, first_seq=line_offset + 1)


def _tune_and_validate_batch(
    batch: MicroBatch, stateful: bool, validate_order: bool
) -> None:
    """Coalesce a stateful batch based on its row count and validate ``seq`` order, using a single aggregation.

    A stateful batch is fully consumed even when it replays a committed batch, because Spark does not commit its state
    otherwise.
    """
    seq = F.col("seq")
    retained_seq = (
        F.when(batch.is_new(seq), seq) if batch.trigger.quarantine_out_of_order else seq
    )
    bounds = [F.min(retained_seq), F.max(retained_seq)] if validate_order else []
    row_count, *seq_range = batch.rows.agg(F.count("*"), *bounds).first()
    if stateful:
        batch.rows = batch.rows.coalesce(1 + row_count // _CHANGED_ROWS_PER_TASK)
    if validate_order:
        batch.rows = batch.without_out_of_order(batch.rows)
        batch.check_order(*seq_range)


def _validate_pinned_settings(
    output: HadoopPath, pinned: dict[str, str], settings: dict[str, Any]
) -> None:
    for name, value in settings.items():
        if pinned.setdefault(name, repr(value)) != repr(value):
            raise ValueError(
                f"{output} was built with {name} {pinned[name]}; use a new output for {value!r}"
            )

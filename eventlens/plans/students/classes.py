"""Rolling aggregates per class, emitted after every record in ``seq`` order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.operators.folds import Fold
from eventlens.operators.partitioning import SLICE_NO, with_slice_number
from eventlens.operators.rolling import RollingExtreme
from eventlens.plans.students.averages import PAIRWISE_AVERAGE
from eventlens.sinks.tables import AppendTable, write_once
from eventlens.streaming.keyed import update_fold, update_running_aggregates
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)

CLASS_KEYS = ("classes",)
STUDENT_FIELDS = ("student_name", "age", "classes", "grade")


def write_slices(
    students: DataFrame,
    output: HadoopPath,
    *,
    keys: Sequence[str] = CLASS_KEYS,
    slices: int = 8,
) -> DataFrame:
    """Write records to a fixed number of partitions under ``slices``, keeping each key's rows in one partition."""
    return write_once(
        with_slice_number(students, keys, slices),
        output / "slices",
        partition_by=[SLICE_NO],
    )


def replay_age_extreme(students: DataFrame, kind: str = "min") -> DataFrame:
    """Return the running ``min`` or ``max`` age per class for each stored record, in field and whole-record variants."""
    return (
        _build_age_extreme(kind)
        .over(students, CLASS_KEYS)
        .select("seq", "variant", *STUDENT_FIELDS)
    )


def trace_age_extreme(
    students: DataFrame,
    output: HadoopPath,
    *,
    kind: str = "max",
    trigger: Trigger = AVAILABLE_NOW,
) -> dict[str, AppendTable]:
    """Append the running ``max`` or ``min`` age per class for each streamed record, to one table per variant."""
    extreme = _build_age_extreme(kind)
    tables = {variant: AppendTable(output / variant) for variant in extreme.variants}

    def process_batch(batch: MicroBatch) -> None:
        batch.pin(kind=kind)
        running_df = update_running_aggregates(
            batch, batch.rows, CLASS_KEYS, ["seq"], extreme.measures()
        )
        result_df = batch.cache(
            extreme.emit(running_df, CLASS_KEYS).select(
                "seq", "variant", *STUDENT_FIELDS
            )
        )
        for variant, table in tables.items():
            table.append(result_df.filter(F.col("variant") == variant), batch.id)

    run_stream(students, output, process_batch, trigger, in_seq_order=True)
    return tables


def trace_class_fold(
    students: DataFrame,
    output: HadoopPath,
    *,
    fold: Fold = PAIRWISE_AVERAGE,
    trigger: Trigger = AVAILABLE_NOW,
) -> AppendTable:
    """Fold each class's records and append every intermediate result to ``steps``.

    The default fold averages the previous result with the next grade. This weights recent grades more heavily and is
    not the arithmetic mean.
    """
    steps_table = AppendTable(output / "steps")

    def process_batch(batch: MicroBatch) -> None:
        steps_table.append(
            update_fold(
                batch, batch.rows, CLASS_KEYS, ["student_name", "age", "grade"], fold
            ),
            batch.id,
        )

    run_stream(students, output, process_batch, trigger, in_seq_order=True)
    return steps_table


def _build_age_extreme(kind: str) -> RollingExtreme:
    return RollingExtreme(kind, "age", others=["student_name", "grade"])

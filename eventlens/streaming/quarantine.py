"""Quarantine records that fail parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlens.sinks.tables import AppendTable
from eventlens.sources.records import REASON_COL, accepted, filter_rejected
from eventlens.streaming.microbatch import MicroBatch

QUARANTINE_TABLE = "quarantine"
LINE_QUARANTINE_COLUMNS = ("file_name", "seq", "line")


class InvalidRecordError(ValueError):
    """Raised in strict mode when a record cannot be parsed."""


def quarantine_invalid_records(
    batch: MicroBatch,
    evidence: Sequence[str] = LINE_QUARANTINE_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Return the valid records of a parsed batch and append the invalid ones to the job's quarantine table.

    The table stores the rejection reason and any ``evidence`` columns present in the feed. With ``strict``, an invalid
    record fails the batch before anything is written.
    """
    evidence_cols = [name for name in evidence if name in batch.rows.columns]
    invalid_df = filter_rejected(batch.rows).select(*evidence_cols, REASON_COL)
    if strict and (first_invalid := invalid_df.first()) is not None:
        raise InvalidRecordError(f"invalid record: {first_invalid.asDict()}")
    if not batch.ends_input:
        AppendTable(batch.output / QUARANTINE_TABLE).append(invalid_df, batch.id)
    return accepted(batch.rows)

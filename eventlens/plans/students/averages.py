"""Pairwise average of grades, implemented as a fold. This module runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.operators.callbacks import register_pickle_by_value
from eventlens.operators.folds import Fold, Record

register_pickle_by_value(__name__)


def _pairwise_average_step(so_far: Record, record: Record) -> Record:
    return {
        "student_name": None,
        "age": 0,
        "grade": (so_far["grade"] + record["grade"]) / 2,
    }


def _scan_pairwise_averages(
    records: pa.StructArray, starts: np.ndarray
) -> pa.StructArray:
    """Compute running pairwise averages. Every step rounds, so only a sequential loop gives bit-identical results."""
    flagged_grades, acc = (
        zip(
            starts.tolist(),
            records.field("grade").to_numpy(zero_copy_only=False).tolist(),
        ),
        0.0,
    )
    columns = {
        "student_name": pc.if_else(starts, records.field("student_name"), None),
        "age": pc.if_else(starts, records.field("age"), 0),
        "grade": np.array(
            [
                acc := grade if is_start else (acc + grade) / 2
                for is_start, grade in flagged_grades
            ]
        ),
    }
    return pa.record_batch(columns).to_struct_array()


# 2,200 warm-up rows suffice: each step halves the weight of earlier rows, and a double spans under 2,200 binary places.
PAIRWISE_AVERAGE = Fold(
    _pairwise_average_step, warm_up_rows=2200, scan=_scan_pairwise_averages
)

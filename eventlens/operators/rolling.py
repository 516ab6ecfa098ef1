"""Running minimum or maximum of a field, emitted after every record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.measures import Measures, greatest, least
from eventlens.operators.ordered import with_running_aggregates


@dataclass(frozen=True)
class RollingExtreme:
    """Running maximum or minimum of ``field``, in two variants that differ in how the ``others`` fields are filled.

    The ``max`` (or ``min``) variant takes them from the key's first record. The ``max_by`` (or ``min_by``) variant
    takes them from the record with the extreme value, choosing the earliest on ties.
    """

    kind: str
    field: str
    others: Sequence[str]

    def __post_init__(self) -> None:
        if self.kind not in ("max", "min"):
            raise ValueError(f"kind must be 'max' or 'min', got {self.kind!r}")

    @property
    def variants(self) -> tuple[str, str]:
        return self.kind, f"{self.kind}_by"

    def measures(self) -> Measures:
        extreme_measure, tie_breaker = (
            (greatest, F.bitwise_not("seq"))
            if self.kind == "max"
            else (least, F.col("seq"))
        )
        return {
            "first_record": least(F.struct("seq", *self.others)),
            "holder": extreme_measure(
                F.struct(self.field, tie_breaker.alias("tie_break"), *self.others)
            ),
        }

    def emit(self, running_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode each row of running measures into two rows, one per ``variant``."""
        variant_structs = [
            F.struct(
                F.lit(variant).alias("variant"),
                F.col("holder")[self.field].alias(self.field),
                *[F.col(source_col)[name].alias(name) for name in self.others],
            )
            for variant, source_col in zip(self.variants, ("first_record", "holder"))
        ]
        return running_df.select("seq", *keys, F.inline(F.array(*variant_structs)))

    def over(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute both variants for every row of a batch DataFrame, accumulating in ``seq`` order."""
        return self.emit(
            with_running_aggregates(df, keys, ["seq"], self.measures()), keys
        )

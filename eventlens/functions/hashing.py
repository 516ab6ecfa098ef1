"""Hash functions for mapping visitor ids to bitmap positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Visitor bitmap parameters: the polynomial hash base, and log2 of the default size in bits (64 MiB).
HASH_BASE = 61
BITMAP_SIZE_LOG2 = 29

_MAX_DIGITS = len(str(2**63))
_MAX_SIZE_LOG2 = 48


def bitmap_offset(column: str, size_log2: int = BITMAP_SIZE_LOG2) -> Column:
    """Return the bit offset of a non-null integer id: the base-61 hash of its decimal string, modulo the bitmap size.

    A digit's character code is ``ord("0")`` plus its value, so the polynomial hash equals that of an all-zero string
    of the same length plus a weighted sum of the digits. The weights are reduced modulo the bitmap size so the sum
    cannot overflow. This is much cheaper than looping over the characters.
    """
    if not 0 < size_log2 <= _MAX_SIZE_LOG2:
        raise ValueError(
            f"size_log2 must be between 1 and {_MAX_SIZE_LOG2}, got {size_log2}"
        )
    size, id_sql = 1 << size_log2, f"`{column}`"
    weights = [pow(HASH_BASE, power, size) for power in range(_MAX_DIGITS + 1)]
    digit_sum = " + ".join(
        f"{id_sql} div {10**power}L % 10 * {weights[power]}L"
        for power in range(_MAX_DIGITS)
    )

    def zero_hashes(prefix: str) -> str:
        by_length = [
            ord(prefix) * weight + ord("0") * sum(weights[:power])
            for power, weight in enumerate(weights)
        ]
        return f"array({', '.join(f'{value}L' for value in by_length)})"

    zero_hash = f"element_at(if({id_sql} < 0, {zero_hashes('-')}, {zero_hashes('0')}), length(string({id_sql})))"
    return F.expr(f"({zero_hash} + abs({digit_sum})) % {size}L")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
    )

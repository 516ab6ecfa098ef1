"""Additive paragraph fingerprints that are order-independent and can be updated incrementally.

SHAKE-128 expands each paragraph (a non-empty line) into a wide vector, and a fingerprint is the lane-wise sum of those
vectors modulo 2^32 (Bellare and Micciancio, 1997). It has two parts:

- In the *identity* lanes, a paragraph's values are uniformly random. Equal sums mean equal multisets of paragraphs.
- In the *similarity* lanes, they are plus or minus the square root of its length. The cosine similarity of two sums
  estimates the fraction of text in shared paragraphs, with a standard error of at most 0.09.

The width is sufficient for deduplication and change detection, but too small to resist deliberate collision attacks.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import to_byte_buffer, slice_batches
from eventlens.llm.corpus import make_sliced_arrow_udf

IDENTITY_LANES = 64
SIMILARITY_LANES = 128
LANES = IDENTITY_LANES + SIMILARITY_LANES

_LANE_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 << 20
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint(text: Column) -> Column:
    """Compute the binary fingerprint of a full text. Null, empty and newline-only texts give all zeros."""
    return update_fingerprint(F.lit(None), inserted=text)


def update_fingerprint(
    current: Column, inserted: Column | None = None, deleted: Column | None = None
) -> Column:
    """Add the paragraphs of ``inserted`` to a fingerprint and remove those of ``deleted``. Nulls count as empty."""

    def update_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [
                (_unpack_lanes(old) + _fingerprint_delta(removed, added)).tobytes()
                for old, added, removed in rows
            ],
            pa.binary(),
        )

    text_cols = [F.lit(text).cast("binary") for text in (inserted, deleted)]
    return make_sliced_arrow_udf(update_batch, "binary", _SLICE_BYTES)(
        current.cast("binary"), *text_cols
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate text similarity, from 0 to 1, from two fingerprints. The result is 1 if and only if they are equal."""

    def compare_batch(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _estimate_similarity,
                map(_unpack_lanes, left_values.to_pylist()),
                map(_unpack_lanes, right_values.to_pylist()),
            ),
            pa.float64(),
        )

    return make_sliced_arrow_udf(compare_batch, "double", _SLICE_BYTES)(left, right)


def compare_versions(
    docs: DataFrame, versions: Mapping[str, Column], output_col: str = "fingerprints"
) -> DataFrame:
    """Add a struct with the ``original`` fingerprint of ``text`` and each version's ``fingerprint`` and ``likeness``.

    A version's fingerprint is derived from the original by hashing only the paragraphs that differ. Null text is
    treated as empty. Rows are processed independently, so ids may be null or duplicated. An existing ``output_col`` is
    replaced and all other columns are preserved. Empty input yields no rows.
    """
    version_type = pa.struct({"fingerprint": pa.binary(), "likeness": pa.float64()})
    result_type = pa.struct(
        {"original": pa.binary(), **dict.fromkeys(versions, version_type)}
    )

    def compare_row(text: bytes | None, *version_texts: bytes | None) -> tuple:
        original = _fingerprint_delta(None, text)
        version_lanes = [
            original + _fingerprint_delta(text, version_text)
            for version_text in version_texts
        ]
        return original.tobytes(), *[
            (lanes.tobytes(), _estimate_similarity(original, lanes))
            for lanes in version_lanes
        ]

    def compare_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_row, *(column.to_pylist() for column in columns)), result_type
        )

    fields_ddl = "".join(
        f", `{version}`: struct<fingerprint: binary, likeness: double>"
        for version in versions
    )
    text_cols = [text.cast("binary") for text in (F.col("text"), *versions.values())]
    return docs.withColumn(
        output_col,
        make_sliced_arrow_udf(
            compare_batch, f"struct<original: binary{fields_ddl}>", _SLICE_BYTES
        )(*text_cols),
    )


def sum_fingerprints(
    df: DataFrame, keys: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """Compute the combined fingerprint of each group's texts, for example to verify that a reshuffle lost no data.

    Lanes are partially aggregated within each task, so groups may be of any size. Null fingerprints count as zero.
    """

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            data, offsets = to_byte_buffer(
                batch["lanes"].fill_null(bytes(LANES * _LANE_DTYPE.itemsize))
            )
            lanes = pa.ListArray.from_arrays(
                offsets // _LANE_DTYPE.itemsize, data.view(_LANE_DTYPE).astype(np.int64)
            )
            yield pa.record_batch({"key": batch["key"], "lanes": lanes})

    def to_little_endian_hex(lane: Column) -> Column:
        return F.concat(
            *[
                F.lpad(F.hex(F.shiftright(lane["sum"], shift) % 256), 2, "0")
                for shift in range(0, 32, 8)
            ]
        )

    packed_df = df.select(
        F.struct(F.lit(0), *keys).alias("key"), F.col(column).alias("lanes")
    )
    schema = packed_df.withColumn(
        "lanes", F.array().cast("array<long>")
    ).schema.toNullable()
    lanes_df = packed_df.mapInArrow(unpack_batches, schema).select(
        "key", F.posexplode("lanes")
    )
    lane_sums_df = lanes_df.groupBy("key", "pos").agg(
        (F.sum(F.col("col").cast("decimal(18)")) % 2**32).cast("long").alias("sum")
    )
    hex_lanes = F.transform(
        F.sort_array(F.collect_list(F.struct("pos", "sum"))), to_little_endian_hex
    )
    summed_df = lane_sums_df.groupBy("key").agg(
        F.unhex(F.array_join(hex_lanes, "")).alias("lanes")
    )
    return summed_df.select(
        *[F.col("key")[key].alias(key) for key in keys], F.col("lanes").alias(column)
    )


def _unpack_lanes(packed: bytes | None) -> np.ndarray:
    return (
        np.frombuffer(packed, _LANE_DTYPE) if packed else np.zeros(LANES, _LANE_DTYPE)
    )


def _fingerprint_delta(old_text: bytes | None, new_text: bytes | None) -> np.ndarray:
    """Return the change in a fingerprint when the paragraphs of ``old_text`` are replaced by those of ``new_text``."""
    counts = Counter((new_text or b"").split(b"\n"))
    counts.subtract((old_text or b"").split(b"\n"))
    changed = [
        (paragraph, count) for paragraph, count in counts.items() if paragraph and count
    ]
    delta = np.zeros(LANES, np.int64)
    identity_bytes = IDENTITY_LANES * _LANE_DTYPE.itemsize
    for start in range(0, len(changed), _PARAGRAPHS_PER_BATCH):
        paragraphs, net_counts = zip(*changed[start : start + _PARAGRAPHS_PER_BATCH])
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(identity_bytes + SIMILARITY_LANES // 8)
            for paragraph in paragraphs
        )
        vectors = np.frombuffer(digests, np.uint8).reshape(len(paragraphs), -1)
        signs = 2 * np.unpackbits(vectors[:, identity_bytes:], axis=1).view(np.int8) - 1
        delta[:IDENTITY_LANES] += np.array(net_counts) @ vectors[
            :, :identity_bytes
        ].view(_LANE_DTYPE)
        delta[IDENTITY_LANES:] += (
            np.multiply(
                net_counts, [math.isqrt(len(paragraph)) for paragraph in paragraphs]
            )
            @ signs
        )
    return delta.astype(_LANE_DTYPE)


def _estimate_similarity(left: np.ndarray, right: np.ndarray) -> float:
    if np.array_equal(left, right):
        return 1.0
    left, right = (
        lanes[IDENTITY_LANES:].view("<i4").astype(float) for lanes in (left, right)
    )
    cosine = left @ right / (math.sqrt((left @ left) * (right @ right)) or 1)
    return min(max(float(cosine), 0.0), 1 - 1e-6)

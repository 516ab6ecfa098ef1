"""Exact substring deduplication of a corpus, using a distributed sparse suffix array.

A *window* is any ``min_length`` consecutive bytes of a text. Each window selects about half of its bytes as its
*anchor*, based only on its content, so equal windows have equal anchors and about 30 adjacent windows share one.

1. Count the anchor hashes. Windows whose anchor occurs once are unique, so most text is never compared.
2. Partition by anchor each *segment*, the run of windows around a repeated anchor.
3. Sort the suffixes that start at the anchors, forwards and backwards. Two windows are equal if and only if the longest
   common extensions in both directions cover them.
4. Remove every occurrence of a window except the first.

Hashes only generate candidates; matches are verified on the bytes. Frequent text does not cause skew: each task
pre-aggregates anchors and deduplicates segments locally, and windows around a hot anchor are partitioned by content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.folders import materialize
from eventlens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffer,
    slice_batches,
    mix64,
    run_start_mask,
)
from eventlens.llm.corpus import text_or_empty
from eventlens.llm.suffixes import SuffixArray
from eventlens.operators.joins import LookupTable

_PROBE_BYTES = 8
_BLOCK_WINDOWS = 1 << 16
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_SLICE_BYTES = 16 << 20
_SEGMENT_CACHE_SIZE = 200_000
_SEGMENTS_PER_BATCH = 20_000
_MAX_DOC_ID = 2**63 - 1

# ``lead`` is the anchor's byte offset within the segment. A null ``segment`` marks a span already known to be a repeat.
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(["anchor", "position", "doc"], pa.int64())
    | dict.fromkeys(["start", "end", "lead"], pa.int32())
    | {"segment": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, hot_anchor_count: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Substrings are matched against the
    original input, may overlap their earlier occurrence, and never span documents. ``hot_anchor_count`` limits how many
    distinct segments are sorted together and does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges, and the ``kept`` bytes.
    A range may split a multi-byte character, so ``text`` holds the kept bytes with invalid UTF-8 replaced.

    Null text is treated as empty, and a null ``doc_id`` sorts last. Different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result. Other columns are ignored,
    and empty input produces empty output. Long texts are scanned in blocks.
    """
    if min_length < 2 * _PROBE_BYTES:
        raise ValueError(
            f"min_length must be at least {2 * _PROBE_BYTES}, got {min_length}"
        )
    texts = docs.select(
        F.xxhash64("doc_id", text_or_empty()).alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("position"),
        F.col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
    )
    # Both joins use every column of ``texts`` so that Spark can reuse a single shuffle.
    candidates = texts.join(
        _find_repeated_anchors(texts, min_length, hot_anchor_count), "doc"
    )
    segments = candidates.mapInArrow(
        partial(_extract_segments, length=min_length),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    sort_keys = "anchor", "position", "doc", F.col("start") + F.col("lead")
    grouped = segments.repartition("anchor").sortWithinPartitions(*sort_keys)
    spans = grouped.mapInArrow(
        partial(_find_repeats, length=min_length),
        "position long, doc long, start int, end int",
    )
    spans = spans.groupBy("doc").agg(
        F.collect_set(F.struct("position", "start", "end")).alias("spans")
    )
    output_schema = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
    cleaned = texts.join(spans, "doc", "left").mapInArrow(_remove_spans, output_schema)
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_repeated_anchors(
    texts: DataFrame, length: int, hot_threshold: int
) -> DataFrame:
    """Return, per ``doc``, the anchors that are ``repeated`` in the corpus and the subset that is ``hot``."""
    anchors = texts.select("doc", "text").mapInArrow(
        partial(_list_anchors, length=length), "anchor long, doc long, count long"
    )
    # Zero-count rows were pre-aggregated into another row. They need not be co-located, so salt them by document.
    salted_window = Window.partitionBy(
        "anchor", F.when(F.col("count") == 0, F.hash("doc"))
    )
    repeated = materialize(
        anchors.withColumn("count", F.sum("count").over(salted_window)).where(
            F.col("count") != 1
        )
    )
    hot = (
        repeated.where(F.col("count") > hot_threshold)
        .select("anchor", F.col("anchor").alias("hot"))
        .distinct()
    )
    per_doc = LookupTable(hot, ["anchor"]).join(repeated, "left").groupBy("doc")
    return per_doc.agg(
        F.collect_set("anchor").alias("repeated"), F.collect_set("hot").alias("hot")
    )


def _anchored_segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the anchor hashes, starts, ends and anchor offsets of a text's segments, one block at a time.

    Anchors are mod-minimizers (Groot Koerkamp and Pibiri, 2024): the position of the window's smallest eight-byte
    probe, modulo the number of possible anchor offsets.
    """
    num_offsets = (length - _PROBE_BYTES + 1) // 2
    last_probe = length - num_offsets + 1 - _PROBE_BYTES
    probe_offsets = np.append(np.arange(0, last_probe, _PROBE_BYTES), last_probe)
    for block_start in range(0, len(text) - length + 1, _BLOCK_WINDOWS):
        num_windows = min(_BLOCK_WINDOWS, len(text) - length + 1 - block_start)
        probes = (
            np.ndarray(
                num_windows + length - _PROBE_BYTES, "<u8", text, block_start, (1,)
            )
            * GOLDEN_RATIO_64
        )
        positions = np.arange(len(probes), dtype=np.uint64)
        rolling_min = probes & ~_LOW_32_BITS_MASK | positions
        width = 1
        while width < 2 * num_offsets:
            step = min(width, 2 * num_offsets - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        minimizers = rolling_min[:num_windows].astype(np.int32)
        minimizers -= (
            minimizers
            >= np.arange(num_offsets, num_offsets + num_windows, dtype=np.int32)
        ) * np.int32(num_offsets)
        bounds = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [num_windows]]
        )
        starts = bounds[:-1]
        anchors = minimizers[bounds[:-1]]
        hashes = mix64(
            probes[anchors[:, None] + probe_offsets] + probe_offsets.view(np.uint64)
        ).sum(axis=1)
        yield hashes.view(np.int64), block_start + starts, bounds[1:] + (
            block_start + length - 1
        ), anchors - starts


def _list_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's anchors. An anchor's first row holds its total count in the slice; the rest hold zero."""
    for batch in slice_batches(batches, _SLICE_BYTES, max_rows=10_000):
        blocks = [
            (doc, *np.unique(hashes, return_counts=True))
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"].to_pylist())
            for hashes, *_ in _anchored_segments(text, length)
        ]
        if blocks:
            docs, anchors, counts = zip(*blocks)
            docs = np.repeat(docs, list(map(len, anchors)))
            anchors = np.concatenate(anchors)
            _, first_idx, inverse = np.unique(
                anchors, return_index=True, return_inverse=True
            )
            totals = np.bincount(
                first_idx[inverse], np.concatenate(counts), len(anchors)
            ).astype(np.int64)
            yield pa.record_batch({"anchor": anchors, "doc": docs, "count": totals})


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the segments around repeated anchors, or single windows around hot ones.

    Duplicates found within the task are emitted as spans with a null ``segment``.
    """
    earliest: dict[bytes, tuple[int, int, int]] = {}
    rows: list[tuple] = []

    def record_if_seen(segment: bytes, location: tuple[int, int, int]) -> bool:
        first_seen = earliest.get(segment)
        if first_seen is None or location < first_seen:
            earliest[segment] = location
            return False
        if first_seen < location:
            position, doc, start = location
            end = start + len(segment)
            if (
                rows
                and rows[-1][:3] == (doc, position, doc)
                and rows[-1][3] <= start <= rows[-1][4] <= end
            ):
                start = rows.pop()[3]
            rows.append((doc, position, doc, start, end, 0, None))
        return True

    def flush() -> pa.RecordBatch:
        columns = [
            pa.array(column, dtype)
            for column, dtype in zip(zip(*rows), _SEGMENT_SCHEMA.types)
        ]
        rows.clear()
        if len(earliest) > _SEGMENT_CACHE_SIZE:
            earliest.clear()
        return pa.record_batch(columns, schema=_SEGMENT_SCHEMA)

    for row in (
        row
        for batch in slice_batches(batches, _SLICE_BYTES)
        for row in batch.to_pylist()
    ):
        position, doc, text = row["position"], row["doc"], row["text"]
        repeated = set(row["repeated"])
        hot = set(row["hot"])
        for block in _anchored_segments(text, length):
            for anchor, start, end, lead in zip(*(column.tolist() for column in block)):
                if anchor not in repeated or record_if_seen(
                    segment := text[start:end], (position, doc, start)
                ):
                    continue
                if anchor not in hot:
                    rows.append((anchor, position, doc, start, end, lead, segment))
                    continue
                for i in range(start, end - length + 1):
                    window = text[i : i + length]
                    if window == segment or not record_if_seen(
                        window, (position, doc, i)
                    ):
                        rows.append(
                            (
                                xxhash.xxh3_64_intdigest(window) >> 1,
                                position,
                                doc,
                                i,
                                i + length,
                                0,
                                window,
                            )
                        )
            if len(rows) >= _SEGMENTS_PER_BATCH:
                yield flush()
    if rows:
        yield flush()


def _find_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the span of each segment covered by repeated windows. Input must be sorted by anchor, then corpus order.

    When an anchor continues into the next batch, only its segments that contain a first occurrence are carried over.
    """
    carryover = None
    for batch in batches:
        yield batch.filter(batch["segment"].is_null()).select(
            ["position", "doc", "start", "end"]
        )
        rows = batch.filter(batch["segment"].is_valid())
        if not len(rows):
            continue
        rows = rows if carryover is None else pa.concat_batches([carryover, rows])
        first, last, has_first_occurrence = _find_repeated_windows(rows, length)
        start = rows["start"].to_numpy()
        anchors = rows["anchor"].to_numpy()
        spans = {
            "position": rows["position"],
            "doc": rows["doc"],
            "start": start + first,
            "end": start + last + length,
        }
        yield pa.record_batch(spans).filter(first >= 0)
        carryover = rows.filter(has_first_occurrence & (anchors == anchors[-1]))


def _find_repeated_windows(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, ...]:
    """Return each segment's first and last repeated window offsets (-1 if none) and whether it has a first occurrence.

    Every window in a segment contains the anchor, so the first and last repeated windows cover all those in between.
    """
    data, offsets = to_byte_buffer(rows["segment"])
    anchor, position, doc, start, _, lead = (
        column.to_numpy() for column in rows.columns[:-1]
    )
    is_group_start = run_start_mask(anchor)
    tail = np.diff(offsets) - lead
    forward_sa = SuffixArray(data, offsets[:-1] + lead, tail, is_group_start)
    backward_sa = SuffixArray(
        data[::-1], len(data) - offsets[:-1] - lead, lead, is_group_start
    )
    location_rank = np.cumsum(run_start_mask(position, doc, start + lead))
    first, last = np.full((2, len(rows)), -1, np.int32)
    has_first_occurrence = np.zeros(len(rows), bool)
    for shift in range(int(lead.max()) + 1):
        candidates = np.flatnonzero((lead >= shift) & (tail >= length - shift))
        keys = (
            forward_sa.classes(length - shift)[candidates] * (len(rows) + 1)
            + backward_sa.classes(shift)[candidates]
        )
        _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
        is_repeat = (
            location_rank[candidates] > location_rank[candidates[first_idx[inverse]]]
        )
        repeats = candidates[is_repeat]
        first[repeats] = lead[repeats] - shift
        last[repeats] = np.maximum(last[repeats], first[repeats])
        has_first_occurrence[candidates[~is_repeat]] = True
    return first, last, has_first_occurrence


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES // 4):
        sizes, removed, kept = [], [], []
        for text, position, spans in zip(
            batch["text"].to_pylist(), batch["position"].to_pylist(), batch["spans"]
        ):
            merged = _merge_spans(spans.values, position) if spans.is_valid else []
            bounds = [0, *(offset for span in merged for offset in span), len(text)]
            sizes.append(len(text))
            removed.append(merged)
            kept.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(sizes),
            pa.array(removed, _SPANS_TYPE),
            pa.array(kept, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])


def _merge_spans(spans: pa.StructArray, position: int) -> list[tuple[int, int]]:
    """Merge a document's overlapping or adjacent spans. ``position`` disambiguates documents whose hashes collide."""
    merged: list[tuple[int, int]] = []
    for span_position, start, end in sorted(
        zip(*(field.to_numpy().tolist() for field in spans.flatten()))
    ):
        if span_position != position:
            continue
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged

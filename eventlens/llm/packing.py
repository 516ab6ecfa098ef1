"""Pack documents into fixed-length training sequences that each follow the target source mixture.

Each source is a token queue scheduled by deficit round-robin. Every round adds the queue's *quantum*, its share of one
sequence, to its deficit, dequeues that many whole tokens, and carries the fractional remainder to the next round. The
dequeued tokens are concatenated into one stream and split into sequences.

After ``r`` rounds a queue has emitted ``floor(r * quantum)`` tokens, and the fractional part is its deficit. Each task
can therefore compute the deficits at the start of any round and place its documents independently of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    slice_batches,
    lengths_to_offsets,
    expand_counts,
)
from eventlens.llm.corpus import text_or_empty
from eventlens.llm.tokenizer import encoder_for, broadcast_tokenizer
from eventlens.operators.measures import total
from eventlens.operators.ordered import with_running_aggregates

ID_BYTES = 4
MIN_QUANTUM = 8

_TEXT_SLICE_BYTES = 512 << 10
_ID_SLICE_BYTES = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    end_id: int = 0,
    weights: Mapping[str, float] | None = None,
    seed: int = 0,
    sequences_per_round: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces that fill sequences of ``length`` tokens.

    ``weights`` sets the fraction of every sequence for the listed sources; the others share the remainder in proportion
    to their size. By default, each sequence therefore matches the corpus distribution. When a queue is exhausted the
    others fill its share, so every token is used exactly once and only the last sequence is short. ``seed`` controls
    the document order within each queue. With a larger ``sequences_per_round``, the mixture holds across that many
    sequences combined, and pieces are proportionally longer.

    Returns one row per piece: ``doc_id``, ``source``, its ``start`` within the document's ``doc_tokens`` tokens, its
    ``length``, its ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian uint32.

    Sources with fewer than ``MIN_QUANTUM`` tokens per round share one queue with the null source. Null text is treated
    as empty and yields only ``end_id``. Duplicate rows and null ids are packed like any other row, and long texts are
    split into more pieces. Other columns are ignored, and empty input gives empty output.
    """
    weights = dict(weights or {})
    if (
        min(length, sequences_per_round, *weights.values()) <= 0
        or sum(weights.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "sizes and weights must be positive, and the weights must add up to at most 1"
        )
    tokenized = materialize(_tokenize_documents(docs, tokenizer_file, end_id, seed))
    sources, quanta, sizes = _plan_queues(
        tokenized, length * sequences_per_round, weights
    )
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("source")
    )
    queued = tokenized.withColumn(
        "queue",
        F.when(source_position > 0, source_position - 1).otherwise(len(sources)),
    )
    queued = with_running_aggregates(
        queued, ["queue"], ["draw", "row"], {"queue_end": total(F.col("doc_tokens"))}
    )
    doc_schema = "doc_id long, source string, doc_tokens long"
    piece_schema = "start long, length long, sequence_id long, offset long, ids binary"
    return queued.mapInArrow(
        _DeficitRoundRobin(quanta, sizes, length).cut, f"{doc_schema}, {piece_schema}"
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``ids`` padded to ``length``, unpadded ``n_tokens`` and ``pieces``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(
                concatenated_ids,
                length * ID_BYTES,
                F.lit(pad_id.to_bytes(ID_BYTES, "little")),
            ).alias("ids"),
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, seed: int
) -> DataFrame:
    """Return each document's token ids, a seeded sort key for its queue (``draw``), and a ``row`` tie-breaker.

    The ids are stored, shuffled and sorted, so they use the narrowest dtype that fits the vocabulary and ``end_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_broadcast.value)
        id_type = np.promote_types(encoder.id_type, np.min_scalar_type(end_id))
        for batch in slice_batches(batches, _TEXT_SLICE_BYTES, max_rows=10_000):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"], id_type),
                end_bytes[: id_type.itemsize],
                b"",
            )
            token_counts = pa.array(
                pc.binary_length(ids).to_numpy() // id_type.itemsize, pa.int64()
            )
            yield batch.drop_columns("text").append_column(
                "doc_tokens", token_counts
            ).append_column("ids", pa.array(ids))

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.hash(F.lit(seed), "doc_id", text_or_empty()).alias("draw"),
        text_or_empty().alias("text"),
    )
    tokenized = texts.mapInArrow(
        encode, "doc_id long, source string, draw int, doc_tokens long, ids binary"
    )
    return tokenized.withColumn("row", F.monotonically_increasing_id())


def _plan_queues(
    tokenized: DataFrame, tokens_per_round: int, weights: dict[str, float]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the sources with a dedicated queue, and the quanta and sizes of those queues and the shared queue.

    Apart from weighted sources, at most ``tokens_per_round / MIN_QUANTUM`` qualify, regardless of source cardinality.
    """
    total_tokens = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    per_source = (
        tokenized.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    has_dedicated_queue = F.col("source").isin(list(weights)) | (
        F.col("tokens") >= total_tokens * MIN_QUANTUM / tokens_per_round
    )
    sizes = dict(
        sorted(
            per_source.filter(has_dedicated_queue).collect(),
            key=lambda row: (-row.tokens, row.source),
        )
    )
    sources = list(sizes)
    sizes[None] = total_tokens - sum(sizes.values())
    unweighted_tokens = max(
        1, sum(size for source, size in sizes.items() if source not in weights)
    )
    remaining_weight = max(0.0, 1 - sum(weights.values()))
    shares = np.array(
        [
            weights.get(source, remaining_weight * size / unweighted_tokens)
            for source, size in sizes.items()
        ]
    )
    quanta = np.maximum(1, tokens_per_round * shares / (shares.sum() or 1))
    return sources, quanta, np.array(list(sizes.values()))


@dataclass(frozen=True)
class _DeficitRoundRobin:
    """Deficit round-robin scheduler over queues with the given ``quanta`` and ``sizes``, both in tokens."""

    quanta: np.ndarray
    sizes: np.ndarray
    length: int

    def served(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has emitted after ``rounds`` rounds."""
        return np.minimum(
            (rounds * self.quanta[queue]).astype(np.int64), self.sizes[queue]
        )

    def cut(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ID_SLICE_BYTES):
            queue, queue_end, doc_tokens = (
                batch[name].to_numpy() for name in ("queue", "queue_end", "doc_tokens")
            )
            doc_idx, doc_offset, chunk_size, stream_offset = self._servings(
                queue, queue_end - doc_tokens, queue_end
            )
            # A chunk that crosses a sequence boundary continues in the next sequence.
            chunk_idx, piece_idx = expand_counts(
                (stream_offset + chunk_size - 1) // self.length
                - stream_offset // self.length
                + 1
            )
            sequence_id = stream_offset[chunk_idx] // self.length + piece_idx
            piece_start = np.maximum(
                stream_offset[chunk_idx], sequence_id * self.length
            )
            lengths = (
                np.minimum(
                    (stream_offset + chunk_size)[chunk_idx],
                    (sequence_id + 1) * self.length,
                )
                - piece_start
            )
            id_buffer, _ = to_byte_buffer(batch["ids"])
            ids = id_buffer.view(f"<u{len(id_buffer) // doc_tokens.sum()}").astype(
                f"<u{ID_BYTES}"
            )
            pieces = {
                **{
                    name: batch[name].take(doc_idx[chunk_idx])
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": (doc_offset - stream_offset)[chunk_idx] + piece_start,
                "length": lengths,
                "sequence_id": sequence_id,
                "offset": piece_start % self.length,
                "ids": to_binary_array(ids, lengths_to_offsets(lengths)).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(pieces)

    def _servings(
        self, queue: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents into per-round chunks and return their document index, start, size and stream offset."""
        first_round = np.maximum(0, (begin / self.quanta[queue]).astype(np.int64) - 1)
        doc_idx, round_offset = expand_counts(
            (end / self.quanta[queue]).astype(np.int64) + 2 - first_round
        )
        queue = queue[doc_idx]
        rounds = first_round[doc_idx] + round_offset
        round_start = self.served(queue, rounds)
        chunk_start = np.maximum(round_start, begin[doc_idx])
        chunk_end = np.minimum(self.served(queue, rounds + 1), end[doc_idx])
        stream_offset = chunk_start - round_start
        for other_queue in range(len(self.quanta)):
            stream_offset += self.served(other_queue, rounds + (other_queue < queue))
        non_empty = chunk_start < chunk_end
        return (
            doc_idx[non_empty],
            (chunk_start - begin[doc_idx])[non_empty],
            (chunk_end - chunk_start)[non_empty],
            stream_offset[non_empty],
        )

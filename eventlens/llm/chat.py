"""Parse plain-text chat transcripts into turns with a hidden Markov model, and render them in a canonical format.

Each line has one hidden state: it either starts or continues a turn of some role. The observed features are the line's
speaker marker, if any, and its layout, length and final punctuation. Speaker names, marker styles and role transitions
are learned from labelled transcripts. As a result, a quoted "Note:" does not start a new turn, and turns with an
arbitrary speaker name such as "Alice", or with no marker, are still assigned a role.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.arrays import slice_batches, lengths_to_offsets
from eventlens.llm.corpus import make_sliced_arrow_udf, text_or_empty

ROLES = ("system", "user", "assistant")

_SLICE_BYTES = 2 << 20
_SPEAKER_PATTERN = r"([^\W\d_][\w-]{0,19}(?: [\w-]{1,20})?)"
# One capture group per marker style: "### Name", "**Name:**", "[Name]", "<|name|>", "<Name>" and "Name:".
_TURN_MARKER_RE = re.compile(
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?:: ?|$)|\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:) ?"
    rf"|\[{_SPEAKER_PATTERN}\]:? ?|<\|{_SPEAKER_PATTERN}\|> ?|<{_SPEAKER_PATTERN}> |{_SPEAKER_PATTERN}:(?: |$)"
)
_END_PUNCTUATION = "?.!:"
_SPEAKER_HASH_BUCKETS = 4096
# Built from the feature cardinalities: layout, length, final punctuation, speaker name, and rank by first appearance.
_FEATURE_OFFSETS = lengths_to_offsets(
    np.array([3 * 2**4, 13, len(_END_PUNCTUATION) + 1, _SPEAKER_HASH_BUCKETS, 4])
)
_MISSING_FEATURE = _FEATURE_OFFSETS[-1]
_SMOOTHING = 0.1


@dataclass(frozen=True, eq=False)
class TranscriptModel:
    """Fixed-size HMM log probabilities. State ``2 * r`` starts a turn of role ``r``, and ``2 * r + 1`` continues it.

    The last row of ``transitions`` is the initial state distribution. ``emissions`` has one row per feature value.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray

    def parse(self, text: str) -> list[tuple[str, str]]:
        if not text.strip():
            return []
        lines, bodies, features = _extract_line_features(text.strip("\r\n"))
        turns: list[tuple[str, list[str]]] = []
        for line, body, state in zip(
            lines, bodies, self.viterbi(self.emissions[features].sum(axis=1))
        ):
            if state % 2:
                turns[-1][1].append(line)
            else:
                turns.append((self.roles[state // 2], [body]))
        return [(role, "\n".join(content).strip("\n")) for role, content in turns]

    def viterbi(self, log_likelihoods: np.ndarray) -> list[int]:
        """Return the most probable state sequence, given each line's log likelihood in each state."""
        scores = self.transitions[-1] + log_likelihoods[0]
        backpointers = np.zeros(log_likelihoods.shape, np.int16)
        for step in range(1, len(log_likelihoods)):
            candidates = scores[:, None] + self.transitions[:-1]
            backpointers[step], scores = (
                candidates.argmax(axis=0),
                candidates.max(axis=0) + log_likelihoods[step],
            )
        path = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1]:
            path.append(int(prev_states[path[-1]]))
        return path[::-1]


def fit_transcript_model(
    labelled_df: DataFrame, roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions. ``openings`` lists each turn's start ``line`` and ``role``.

    Line numbers are 0-based. Null texts are ignored, as are turns whose role is null or not in ``roles``.
    With no training examples, the model only enforces that the role stays the same within a turn.
    """
    roles, n_states = tuple(roles), 2 * len(roles)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One row per feature value, one for missing features, one per previous state and one for the initial state.
        counts = np.zeros((_MISSING_FEATURE + n_states + 2, n_states), np.int64)
        for row in (
            row
            for batch in slice_batches(batches, _SLICE_BYTES)
            for row in batch.to_pylist()
        ):
            features = _extract_line_features(row["text"])[2]
            labels = _build_state_labels(row["openings"], len(features), roles)
            prev_states = np.append(n_states, labels[:-1])
            row_indices = np.column_stack(
                [features, _MISSING_FEATURE + 1 + prev_states]
            )
            np.add.at(counts, (row_indices[labels >= 0], labels[labels >= 0, None]), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    df = labelled_df.select("text", "openings").dropna()
    cells, sums = (
        df.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    counts = np.bincount(
        cells.to_numpy(), sums.to_numpy(), (_MISSING_FEATURE + n_states + 2) * n_states
    ).reshape(-1, n_states)

    emissions = np.zeros((_MISSING_FEATURE + 1, n_states))
    for start, end in zip(_FEATURE_OFFSETS, _FEATURE_OFFSETS[1:]):
        # Unseen feature values, such as a new speaker name, keep a score of 0 and so favour no state.
        seen = start + np.flatnonzero(counts[start:end].any(axis=1))
        emissions[seen] = np.log(
            (counts[seen] + _SMOOTHING) / (counts[seen] + _SMOOTHING).sum(axis=0)
        )
    from_state, to_state = np.indices((n_states + 1, n_states))
    allowed = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
    freqs = (counts[_MISSING_FEATURE + 1 :] + _SMOOTHING) * allowed
    transitions = np.log(
        freqs / freqs.sum(axis=1, keepdims=True),
        where=allowed,
        out=np.full(freqs.shape, -np.inf),
    )
    return TranscriptModel(roles, transitions, emissions)


def parse_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel, output_col: str = "turns"
) -> DataFrame:
    """Parse ``text`` into ``output_col``, an array of turns with a ``role`` and ``content`` (marker removed).

    Null or blank text yields no turns; otherwise every line is assigned to a turn, regardless of transcript length.
    Ties are broken in favour of earlier roles, so duplicate rows get identical turns. An existing ``output_col`` is
    replaced and other columns pass through unchanged. Empty input yields empty output.
    """
    broadcast_model = transcripts_df.sparkSession.sparkContext.broadcast(model)
    result_type = pa.list_(pa.struct({"role": pa.string(), "content": pa.string()}))

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.parse, texts.to_pylist()), result_type
        )

    parse_udf = make_sliced_arrow_udf(
        parse, "array<struct<role: string, content: string>>", _SLICE_BYTES
    )
    return transcripts_df.withColumn(output_col, parse_udf(text_or_empty()))


def render_chat(
    turns: Column, begin: str = "<|im_start|>", end: str = "<|im_end|>"
) -> Column:
    """Render turns as one string, in ChatML by default.

    Delimiters inside the content are escaped by inserting a space, which prevents turn injection.
    """

    def render_turn(turn: Column) -> Column:
        content = F.coalesce(turn["content"], F.lit(""))
        for delimiter in (begin, end):
            content = F.replace(
                content, F.lit(delimiter), F.lit(f"{delimiter[:1]} {delimiter[1:]}")
            )
        return F.concat_ws(
            "", F.lit(begin), turn["role"], F.lit("\n"), content, F.lit(f"{end}\n")
        )

    return F.concat_ws("", F.transform(turns, render_turn))


def _extract_line_features(text: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return a transcript's lines, the lines with markers removed, and each line's row indices into ``emissions``."""
    lines = text.replace("\r\n", "\n").split("\n")
    markers = [_TURN_MARKER_RE.match(line) for line in lines]
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    primary_style = (
        markers[0].lastindex
        if markers[0]
        else max(style_counts, key=style_counts.get, default=None)
    )
    bodies = []
    features = []
    speaker_ranks = {}
    in_code_block = False
    prev_blank = True
    for line, marker in zip(lines, markers):
        body = line[marker.end() :] if marker else line
        is_blank = not line.strip()
        style = 0 if not marker else 1 if marker.lastindex == primary_style else 2
        layout = (
            style << 4
            | bool(markers[0]) << 3
            | in_code_block << 2
            | prev_blank << 1
            | is_blank
        )
        values = [
            layout,
            min(len(body).bit_length(), 12),
            _END_PUNCTUATION.find(body.rstrip()[-1:] or " ") + 1,
            -1,
            -1,
        ]
        if marker:
            speaker = marker[marker.lastindex].lower()
            values[3] = zlib.crc32(speaker.encode()) % _SPEAKER_HASH_BUCKETS
            if style == 1 and not in_code_block:
                values[4] = min(
                    speaker_ranks.setdefault(speaker, len(speaker_ranks)), 3
                )
        bodies.append(body)
        features.append(values)
        in_code_block = in_code_block != (body.count("```") % 2 == 1)
        prev_blank = is_blank
    feature_matrix = np.array(features)
    return (
        lines,
        bodies,
        np.where(
            feature_matrix < 0, _MISSING_FEATURE, feature_matrix + _FEATURE_OFFSETS[:-1]
        ),
    )


def _build_state_labels(
    turn_starts: list[dict | None], num_lines: int, roles: tuple[str, ...]
) -> np.ndarray:
    """Return the state label of each line, or -1 where it is unknown."""
    role_by_line = {
        turn_start["line"]: turn_start["role"]
        for turn_start in turn_starts
        if turn_start
    }
    labels, state = np.empty(num_lines, np.int64), -1
    for line in range(num_lines):
        if line in role_by_line:
            state = (
                2 * roles.index(role_by_line[line])
                if role_by_line[line] in roles
                else -1
            )
        labels[line], state = state, state | 1
    return labels

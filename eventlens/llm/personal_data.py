"""Finding and redacting personal data, by fixed formats and by contexts that the corpus itself teaches.

E-mail addresses, IP addresses, card numbers and international phone numbers are found by their format. They are the
*seeds*, together with any known values that the caller adds. Every identifier-like token and the words around it then
form a graph of *values* and lexical *patterns*, which is scored in turns, as in Snowball and Espresso:

- a pattern is trusted if it often surrounds an identifier at all, and most of its distinct values are personal;
- a value becomes known if a fair share of its patterns are trusted, and can then vouch for further patterns.

So "call me on" is learned from international numbers and finds local ones, which no format rule could tell from an
order number. Confidence shrinks with every step away from the seeds, which limits drift.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventlens.folders import materialize
from eventlens.llm.arrays import slice_batches
from eventlens.llm.corpus import (
    join_by_digest,
    text_digest,
    make_sliced_arrow_udf,
    text_or_empty,
)
from eventlens.operators.joins import LookupTable
from eventlens.operators.rows import union_by_name, unique_column_name

MIXED_KIND = "identifier"

_SLICE_BYTES = 1 << 20
_CONTEXT_CHARS = 48
_MIN_TRUSTED_SHARE = 0.25


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# Regex and validator for each kind, with the value captured in group 1. A second alternative, where present, consumes
# runs in which no match can start, so that a long run is not rescanned from each of its characters.
_FORMATS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++"), _is_ip_address),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), _passes_luhn),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
FORMAT_KINDS = tuple(_FORMATS)

# Matches digit groups, or alphanumeric runs joined by separators common in addresses and codes.
_TOKEN_RE = re.compile(
    r"(?:\([0-9]++\) ?|[0-9]++[ .-](?=[0-9(]))++[0-9]*+|[^\W_]++(?:[._@+/-][^\W_]++)*+"
)
_CONTEXT_WORD_RE = re.compile(r"\w+[^\w\n]*|\n")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    min_confidence: float = 0.7,
    min_support: int = 3,
    min_density: float = 0.05,
    iterations: int = 3,
    name: str = "personal_data",
) -> DataFrame:
    """Add an array column ``name`` of spans: ``start``, ``end`` (code points), ``kind``, ``confidence``, ``by_format``.

    ``seeds`` supplies additional known identifiers in ``value`` and ``kind`` columns. A pattern is trusted if at least
    ``min_support`` of its values are known and the sum of their confidences, divided by its number of values plus one,
    reaches ``min_confidence``. It must also surround a candidate in at least ``min_density`` of its occurrences, which
    excludes stop words such as "the". A discovered value gets its pattern's majority kind, or ``identifier`` if there
    is none. Candidates have at least six characters, include at least three digits or an ``@``, and do not overlap
    format matches. Format matches may overlap each other.

    Null or empty text has no spans, and long texts are scanned in full. Document ids are not used, and a repeated value
    counts as evidence only once. An existing ``name`` column is replaced and other columns are preserved. Empty input
    gives empty output. Values and patterns are written to scratch storage only as hashes.
    """
    mentions = materialize(_extract_mentions(docs))
    seed_label = F.struct(
        F.lit(1.0).alias("confidence"), F.col("kind").cast("string").alias("kind")
    ).alias("known")
    seed_values = mentions.where(F.col("kind").isNotNull()).select("value", seed_label)
    if seeds is not None:
        seed_values = union_by_name(
            seed_values,
            seeds.dropna(subset=["value", "kind"]).select(_value_key(), seed_label),
        )
    edges = materialize(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    known_values = _best_match_per_value(seed_values)
    informative_edges = _select_informative_patterns(
        docs, mentions, min_support, min_density
    ).join(edges)
    for _ in range(iterations):
        trusted_patterns = _score_patterns(
            informative_edges, known_values, min_confidence, min_support
        )
        if not trusted_patterns.count:
            break
        previous_count = known_values.count
        known_values = _best_match_per_value(
            union_by_name(known_values.rows, _score_values(edges, trusted_patterns))
        )
        if known_values.count == previous_count:
            break

    kind = F.coalesce("kind", "known.kind").alias("kind")
    by_format = F.col("kind").isNotNull().alias("by_format")
    span = F.struct("start", "end", kind, "known.confidence", by_format)
    spans = (
        known_values.join(mentions)
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(span)).alias(name))
    )
    return join_by_digest(docs, spans, name, 80 * F.size(name)).withColumn(
        name, F.coalesce(name, F.array())
    )


def redact_personal_data(
    docs: DataFrame, seeds: DataFrame | None = None, **options: float
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``, merging overlaps.

    All rows and columns are preserved, and texts with no spans, including nulls, are unchanged. If an ``n_chars``
    column exists, it is updated to the length of the redacted text.
    """
    spans_col = unique_column_name(docs, "personal_data")
    has_spans = F.size(spans_col) > 0
    redact_udf = make_sliced_arrow_udf(_redact, "string", _SLICE_BYTES)
    annotated = find_personal_data(docs, seeds, name=spans_col, **options)
    redacted = annotated.withColumn(
        "text",
        F.coalesce(
            redact_udf(F.when(has_spans, F.col("text")), F.col(spans_col)), "text"
        ),
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn(
            "n_chars", F.when(has_spans, length).otherwise(F.col("n_chars"))
        )
    return redacted.drop(spans_col)


def _value_key() -> Column:
    return text_digest(F.lower(F.col("value").cast("string"))).alias("value")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per format match or candidate, with its ``kind`` (null for candidates) and context ``patterns``.

    Duplicate texts within a batch are scanned once, and their count is recorded in ``copies``.
    """
    schema = pa.schema(
        {
            "digest": pa.binary(),
            "copies": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
        }
        | {"value": pa.string(), "patterns": pa.list_(pa.string())}
    )

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows = [
                dict(
                    zip(
                        schema.names,
                        (
                            digest,
                            copies,
                            *span,
                            kind,
                            text[slice(*span)],
                            _extract_context_patterns(text, *span),
                        ),
                    )
                )
                for (digest, text), copies in Counter(
                    zip(batch["digest"].to_pylist(), batch["text"].to_pylist())
                ).items()
                for *span, kind in _find_candidates(text)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = docs.where(text_or_empty().rlike("[0-9@]")).select(
        text_digest(text_or_empty()).alias("digest"), "text"
    )
    hashed_columns = {
        "value": _value_key(),
        "patterns": F.transform("patterns", lambda pattern: F.xxhash64(pattern)),
    }
    return texts.mapInArrow(extract, from_arrow_schema(schema)).withColumns(
        hashed_columns
    )


def _find_candidates(text: str) -> Iterator[tuple[int, int, str | None]]:
    covered = bytearray(len(text))
    for kind, (pattern, is_valid) in _FORMATS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and is_valid(match[1]):
                    covered[match.start() : match.end()] = b"\1" * len(match[1])
                    yield *match.span(), kind
    for match in _TOKEN_RE.finditer(text):
        token = match[0]
        if (
            len(token) >= 6
            and not token.isalpha()
            and ("@" in token or sum(map(str.isdigit, token)) >= 3)
        ):
            if not any(covered[match.start() : match.end()]):
                yield *match.span(), None


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's contexts, keeping punctuation: the previous word, the previous two, and one word on each side."""
    before = [
        "\n",
        "\n",
        *_CONTEXT_WORD_RE.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower()),
    ]
    after = [*_CONTEXT_WORD_RE.findall(text[end : end + _CONTEXT_CHARS].lower()), "\n"]
    patterns = (
        f"{before[-1]}*",
        f"{before[-2]}{before[-1]}*",
        f"{before[-1]}*{after[0].rstrip(' ')}",
    )
    return [pattern for pattern in patterns if any(map(str.isalpha, pattern))]


def _select_informative_patterns(
    docs: DataFrame, mentions: DataFrame, min_support: int, min_density: float
) -> LookupTable:
    """Return the frequent patterns that surround a mention in at least ``min_density`` of their corpus occurrences."""
    by_pattern = mentions.select(
        F.explode("patterns").alias("pattern"), "copies"
    ).groupBy("pattern")
    frequent_patterns = LookupTable(
        by_pattern.agg(F.sum("copies").alias("filled")).where(
            F.col("filled") > min_support
        ),
        ["pattern"],
    )
    padded_text = F.concat(F.lit("\n\n"), F.lower(text_or_empty()), F.lit("\n"))
    words = docs.select(
        F.regexp_extract_all(
            padded_text, F.lit(f"(?U){_CONTEXT_WORD_RE.pattern}"), 0
        ).alias("words")
    )
    shifted_words = [
        F.slice("words", start, F.size("words") - 3) for start in (1, 2, 4)
    ]
    contexts = words.select(
        F.inline_outer(F.arrays_zip(*shifted_words)).alias("farther", "before", "after")
    )
    left_pattern = F.concat("before", F.lit("*"))
    patterns = (
        left_pattern,
        F.concat("farther", left_pattern),
        F.concat(left_pattern, F.rtrim("after")),
    )
    pattern_counts = frequent_patterns.count_matches(
        contexts.select(F.explode(F.array(*map(F.xxhash64, patterns))).alias("pattern"))
    )
    return LookupTable(
        pattern_counts.where(F.col("filled") >= min_density * F.col("count")).select(
            "pattern"
        ),
        ["pattern"],
    )


def _best_match_per_value(scored_values: DataFrame) -> LookupTable:
    return LookupTable(
        scored_values.groupBy("value").agg(F.max("known").alias("known")),
        ["value"],
        F.octet_length("known.kind"),
    )


def _score_patterns(
    edges: DataFrame, known_values: LookupTable, min_confidence: float, min_support: int
) -> LookupTable:
    """Score patterns by their values and return the trusted ones. Decimal sums keep the result order-independent."""
    per_kind = known_values.join(edges, "left").groupBy(
        "pattern", F.col("known.kind").alias("kind")
    )
    per_kind = per_kind.agg(
        F.count("*").alias("values"),
        F.count("known").alias("support"),
        F.sum(F.col("known.confidence").cast("decimal(7, 6)")).alias("evidence"),
    )
    majority_kind = F.when(
        2 * F.max("evidence") > F.sum("evidence"), F.max_by("kind", "evidence")
    ).otherwise(MIXED_KIND)
    confidence = F.sum("evidence").cast("double") / (F.sum("values") + 1)
    label = F.struct(confidence.alias("confidence"), majority_kind.alias("kind"))
    is_trusted = (confidence >= min_confidence) & (F.sum("support") >= min_support)
    scored = per_kind.groupBy("pattern").agg(
        label.alias("known"), is_trusted.alias("is_trusted")
    )
    return LookupTable(
        scored.where("is_trusted").drop("is_trusted"),
        ["pattern"],
        F.octet_length("known.kind"),
    )


def _score_values(edges: DataFrame, trusted_patterns: LookupTable) -> DataFrame:
    """Score each value by its best pattern, dropping values seen mostly in untrusted contexts, such as dates."""
    trusted_share = F.count("known") / F.count("*")
    scored = (
        trusted_patterns.join(edges, "left")
        .groupBy("value")
        .agg(F.max("known").alias("known"), trusted_share.alias("share"))
    )
    return scored.where(F.col("share") >= _MIN_TRUSTED_SHARE).drop("share")


def _redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def replace_spans(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [text and replace_spans(text, spans) for text, spans in pairs], pa.string()
    )

"""Benchmark contamination detection by winnowing (Schleimer et al., 2003), using only Spark SQL functions.

For both documents and benchmark items, every word k-gram is hashed and the minimum hash in each sliding window becomes
a fingerprint. A shared span of at least the window length has the same minimum hash on both sides, so a join on
fingerprints finds all such spans. Each hit is then extended in both directions, and the resulting phrases are joined to
the items. This second join rejects hash collisions and avoids the fan-out of pairing a document with every item that
only shares a common phrase with it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.corpus import join_by_digest, text_digest, text_or_empty
from eventlens.operators.joins import LookupTable
from eventlens.operators.rows import union_by_name, unique_column_name

# A word is a run of digits, lower-case letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIXED_CASE_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_STEP_BITS = 0xFF


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Flag the words of each document that are part of a match with ``window`` consecutive words of a benchmark item.

    Items shorter than ``window`` must match in full. Only the letters A to Z are lower-cased. ``gram`` is the number of
    words hashed into a fingerprint. Larger values give fewer false positives but more fingerprints, and do not change
    the result.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words, and
    the sorted, distinct ``item_ids`` that matched.

    A null or empty text has no words, in either input. An item with a null id flags words but is omitted from
    ``item_ids``, and items that share an id are listed once. Results depend only on a document's full text, so ids may
    be null or duplicated. Other columns are ignored. Empty ``docs`` yields no rows, and an empty ``benchmark`` yields
    no matches.
    """
    flagged_df = _with_contamination(
        docs.select("doc_id", "text"), benchmark, window, gram, "leak"
    )
    return flagged_df.select(
        "doc_id",
        F.regexp_count(text_or_empty(), F.lit(_MIXED_CASE_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
        F.coalesce("leak.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("leak.spans", F.array()).alias("spans"),
        F.coalesce("leak.item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` flags any word, preserving all columns."""
    temp_col = unique_column_name(docs, "leak")
    return (
        _with_contamination(docs, benchmark, window, gram, temp_col)
        .filter(F.col(temp_col).isNull())
        .drop(temp_col)
    )


@dataclass(frozen=True)
class _WinnowingScheme:
    """Winnowing parameters: fingerprints of ``gram`` words, guaranteed to detect shared spans of ``span`` words."""

    span: int
    gram: int

    def smallest(self, word_hash_cols: Sequence[str]) -> Column:
        """Return a window's minimum k-gram hash, with its low bits replaced by the k-gram's offset in the window."""
        gram_hashes = [
            F.xxhash64(*word_hash_cols[i : i + self.gram])
            for i in range(self.span - self.gram + 1)
        ]
        ranks = [
            gram_hash.bitwiseAND(~_STEP_BITS).bitwiseOR(i)
            for i, gram_hash in enumerate(gram_hashes)
        ]
        return F.least(*ranks) if len(ranks) > 1 else ranks[0]


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, output_col: str
) -> DataFrame:
    if not 1 <= gram <= window <= _STEP_BITS:
        raise ValueError(
            f"expected 1 <= gram <= window <= {_STEP_BITS}, got {gram} and {window}"
        )
    items_df = benchmark.select("item_id", "text", _words()).withColumn(
        "size", F.size("words")
    )
    items_df = items_df.filter(F.col("size") > 0).withColumn(
        "needed", F.least("size", F.lit(window))
    )
    match_lengths = sorted(
        row.needed for row in items_df.select("needed").distinct().collect()
    ) or [window]
    schemes = _build_winnowing_schemes(match_lengths, window, gram)

    texts_df = docs.select(
        text_digest(text_or_empty()).alias("digest"), "doc_id", "text"
    )
    hits_df = LookupTable(
        _item_fingerprints(items_df, schemes, gram), ["fingerprint"]
    ).join(_winnow(texts_df, schemes))
    hits_df = hits_df.groupBy("digest").agg(F.collect_set("position").alias("hits"))
    candidates_df = LookupTable(hits_df, ["digest"], 8 * F.size("hits")).join(
        texts_df, spread_by=["doc_id"]
    )
    spans_df = _extend(
        candidates_df.select("digest", "doc_id", "hits", _words()), match_lengths, gram
    )
    matches_df = LookupTable(
        _item_windows(items_df), ["phrase"], F.octet_length("phrase")
    ).join(spans_df)
    summary_df = _summarize_contamination(matches_df).withColumnRenamed(
        "leak", output_col
    )
    return join_by_digest(
        docs,
        summary_df,
        output_col,
        32
        * (F.size(F.col(output_col)["spans"]) + F.size(F.col(output_col)["item_ids"])),
    )


def _build_winnowing_schemes(
    match_lengths: Sequence[int], window: int, gram: int
) -> list[_WinnowingScheme]:
    """Build one scheme for all items of at least ``gram`` words, plus one for each shorter item length."""
    min_span = min(
        (length for length in match_lengths if length >= gram), default=window
    )
    short_item_schemes = [
        _WinnowingScheme(length, length) for length in match_lengths if length < gram
    ]
    return [_WinnowingScheme(min_span, gram), *short_item_schemes]


def _item_fingerprints(
    items_df: DataFrame, schemes: Sequence[_WinnowingScheme], gram: int
) -> DataFrame:
    """Return the distinct fingerprints of all complete item windows, using the scheme for each item's length."""

    def winnow_items(scheme: _WinnowingScheme) -> DataFrame:
        scheme_items_df = items_df.filter(
            F.least("needed", F.lit(gram)) == scheme.gram
        ).select("size", "text")
        return _winnow(scheme_items_df, [scheme]).filter(
            F.col("window_start") + scheme.span <= F.col("size")
        )

    return union_by_name(*map(winnow_items, schemes)).select("fingerprint").distinct()


def _item_windows(items_df: DataFrame) -> DataFrame:
    starts = F.sequence(F.lit(0), F.col("size") - F.col("needed"))
    spans = F.transform(
        starts, lambda start: _span_struct(start, start + F.col("needed"))
    )
    return items_df.select(
        "item_id", F.explode(spans["phrase"]).alias("phrase")
    ).distinct()


def _span_struct(start: Column, end: Column) -> Column:
    phrase = F.array_join(F.slice("words", start + 1, end - start), " ")
    return F.struct(start.alias("start"), end.alias("end"), phrase.alias("phrase"))


def _words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _winnow(texts_df: DataFrame, schemes: Sequence[_WinnowingScheme]) -> DataFrame:
    """Return the ``fingerprint`` that each scheme selects in each sliding window, and its ``position`` in the text.

    Windows are exploded into rows because Spark generates code for row expressions but interprets lambdas over arrays.
    Hashing is case-insensitive for all letters. This is much cheaper than case-folding only A to Z, and the extra false
    positives are rejected once hits are extended and verified.
    """
    case_folded = F.collate(
        F.upper(F.collate(text_or_empty(), "UNICODE")), "UTF8_BINARY"
    )
    passthrough_cols = texts_df.drop("text").columns
    words_df = texts_df.select(
        *passthrough_cols,
        F.regexp_extract_all(case_folded, F.lit(_MIXED_CASE_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    word_cols = [f"word_{i}" for i in range(max(scheme.span for scheme in schemes))]
    shifted_words = [
        F.slice("words", i + 1, F.size("words")).alias(name)
        for i, name in enumerate(word_cols)
    ]
    windows_df = words_df.select(
        *passthrough_cols,
        F.posexplode(F.arrays_zip(*shifted_words)).alias("window_start", "window"),
    )
    passthrough_cols.append("window_start")
    hashed_df = windows_df.select(
        *passthrough_cols,
        *[F.xxhash64(F.col("window")[name]).alias(name) for name in word_cols],
    )
    min_ranks = F.array(*[scheme.smallest(word_cols) for scheme in schemes])
    min_ranks_df = hashed_df.select(
        *passthrough_cols, F.explode(min_ranks).alias("rank")
    )
    position = F.col("window_start") + F.col("rank").bitwiseAND(_STEP_BITS).cast("int")
    return min_ranks_df.select(
        *passthrough_cols,
        position.alias("position"),
        F.col("rank").bitwiseAND(~_STEP_BITS).alias("fingerprint"),
    )


def _extend(
    candidates_df: DataFrame, match_lengths: Sequence[int], gram: int
) -> DataFrame:
    """Extend ``hits`` to all enclosing spans of the given lengths, each with its ``start``, ``end`` and ``phrase``."""

    def build_spans(length: int) -> Column:
        starts = F.transform(
            "hits", lambda hit: F.sequence(hit - max(length - gram, 0), hit)
        )
        valid_starts = F.filter(
            F.array_distinct(F.flatten(starts)),
            lambda start: start.between(0, F.size("words") - length),
        )
        return F.transform(
            valid_starts, lambda start: _span_struct(start, start + length)
        )

    return candidates_df.select(
        "digest", "doc_id", F.inline(F.concat(*map(build_spans, match_lengths)))
    )


def _summarize_contamination(matches_df: DataFrame) -> DataFrame:
    """Aggregate matches into one ``leak`` struct per text: the matched word count, merged spans and item ids."""
    distinct_spans = F.collect_set(F.struct("start", "end"))
    covered_positions = F.transform(
        distinct_spans, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    per_text_df = matches_df.groupBy("digest").agg(
        F.sort_array(F.array_distinct(F.flatten(covered_positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    run_starts = F.filter(
        "hit", lambda position, i: ~F.get("hit", i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        "hit", lambda position, i: ~F.get("hit", i + 1).eqNullSafe(position + 1)
    )
    merged_spans = F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    summary = F.struct(
        F.size("hit").alias("n_hit"), merged_spans.alias("spans"), "item_ids"
    )
    return per_text_df.select("digest", summary.alias("leak"))

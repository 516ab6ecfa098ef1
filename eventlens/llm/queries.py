"""Report queries that run the corpus operators on a directory of tables and return digests instead of full texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.folders import create_scratch_dir
from eventlens.llm.corpus import read_corpus_table, text_or_empty
from eventlens.llm.decontamination import find_contamination
from eventlens.llm.language import fit_language_model, identify_language
from eventlens.llm.near_duplicates import near_duplicate_classes
from eventlens.llm.packing import pack_documents
from eventlens.llm.personal_data import FORMAT_KINDS, find_personal_data
from eventlens.llm.repeats import remove_repeated_substrings
from eventlens.llm.sharding import write_shards
from eventlens.llm.token_counts import (
    max_prefix_length,
    token_count,
    with_prefix_counts,
)
from eventlens.llm.tokenizer import tokenizer_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048


def repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remaining text."""
    return remove_repeated_substrings(read_corpus_table(spark, tables)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's token count, whether it exceeds ``TOKEN_LIMIT``, and how many characters fit within it."""
    prefix_counts = with_prefix_counts(
        read_corpus_table(spark, tables), tokenizer_path(COUNTING_TOKENIZER)
    )
    n_tokens = token_count(F.col("prefixes"))
    return prefix_counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(F.col("prefixes"), TOKEN_LIMIT).alias("chars_within_limit"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, tables))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Report the position of each document piece in 1,024-token sequences that match the corpus source mixture."""
    return summarize_pieces(
        pack_documents(
            read_corpus_table(spark, tables), tokenizer_path(PACKING_TOKENIZER)
        )
    )


def summarize_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with their token ids replaced by a CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        *extra_cols,
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    contamination = find_contamination(
        read_corpus_table(spark, tables), read_corpus_table(spark, tables, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the matches by format, and all spans."""
    format_matches = F.filter("personal_data", lambda span: span["by_format"])

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter(format_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_corpus_table(spark, tables)).select(
        "doc_id",
        *map(count_by_kind, FORMAT_KINDS),
        F.sha2(_listed(format_matches), 256).alias("base_sha256"),
        _listed(F.col("personal_data")).alias("spans"),
        (F.size("personal_data") - F.size(format_matches))
        .cast("long")
        .alias("n_discovered"),
    )


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write eight shuffled shards with equal row counts and report each document's position as read back from disk."""
    return write_shards(
        read_corpus_table(spark, tables), create_scratch_dir(spark) / "shards"
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% ``held_out`` split."""
    docs = read_corpus_table(spark, tables)
    held_out = is_held_out(F.col("doc_id"))
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    language = F.col("language.lang").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), language, "language.score"
    )


def is_held_out(identifier: Column) -> Column:
    """Return whether a row is in the deterministic 25% evaluation split. Null ids are never held out."""
    return (F.crc32(identifier.cast("string")) % 4).eqNullSafe(2)


def _listed(spans: Column) -> Column:
    """Serialize spans as comma-separated ``kind:start:end``, sorted by kind (``FORMAT_KINDS`` first), then by start."""

    def to_sort_key(span: Column) -> Column:
        rank = F.array_position(
            F.array_append(F.lit(list(FORMAT_KINDS)), span["kind"]), span["kind"]
        )
        return F.struct(
            rank.alias("rank"),
            *[span[field].alias(field) for field in ("kind", "start", "end")],
        )

    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(
        F.transform(F.sort_array(F.transform(spans, to_sort_key)), format_span), ","
    )

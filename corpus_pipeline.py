"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's full output.

Every stage except the last preserves its input columns. Handling of nulls, duplicates and empty input is documented
on the corresponding operator in :mod:`eventlens.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import materialize, releasing_scratch, create_scratch_dir
from eventlens.llm.corpus import read_corpus_table
from eventlens.llm.decontamination import drop_contaminated
from eventlens.llm.language import fit_language_model, filter_languages
from eventlens.llm.near_duplicates import drop_near_duplicates
from eventlens.llm.packing import pack_documents
from eventlens.llm.personal_data import redact_personal_data
from eventlens.llm.queries import PACKING_TOKENIZER, summarize_pieces
from eventlens.llm.tokenizer import tokenizer_path


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep those likely to be in a known language."""
    return filter_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with text in the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the source mix, and return the chunks with their token ids."""
    return summarize_pieces(
        pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)), "ids"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared scratch storage.

    A stage's intermediate tables are deleted once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        output_dir = create_scratch_dir(spark)
        with releasing_scratch():
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
    return docs

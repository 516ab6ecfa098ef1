"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "sen", "na", "ko", "shi", "ya", "mo"],
    "bb": ["der", "ung", "sch", "ein", "ü", "keit", "ver", "ach", "öl", "zu"],
    "cc": ["ро", "ва", "ни", "ст", "ко", "ль", "пе", "да", "жи", "то"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "0",
    "!!! ???",
    "naïve café 日本語 🙂🙂",
    "tab\there\r\nand\x00null",
    "É" * 300,
]


def words(seed: int, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, num_words, lang))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(num_partitions)


def make_texts_df(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string", num_partitions)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def run_corpus_sql(sql: str, tables_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(tables_dir / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

"""Word count jobs. Case, punctuation and Unicode forms are not normalized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.folders import HadoopPath
from eventlens.functions.text import tokens
from eventlens.operators.callbacks import flat_map_column
from eventlens.operators.measures import row_count
from eventlens.sinks.tables import AppendTable, write_once
from eventlens.streaming.keyed import update_running_aggregates
from eventlens.streaming.microbatch import (
    AVAILABLE_NOW,
    MicroBatch,
    Trigger,
    run_stream,
)


def count_words(lines: DataFrame, output: HadoopPath) -> DataFrame:
    """Write the number of occurrences of each word to the table ``word_counts``."""
    words_df = lines.select(F.explode(tokens(F.col("line"))).alias("word"))
    return write_once(
        words_df.groupBy("word").agg(F.count("*").alias("cnt")), output / "word_counts"
    )


def trace_word_counts(
    lines: DataFrame, output: HadoopPath, *, trigger: Trigger = AVAILABLE_NOW
) -> AppendTable:
    """Append a word's running count to ``word_updates`` for each occurrence in a stream of lines."""
    updates_table = AppendTable(output / "word_updates")

    def process_batch(batch: MicroBatch) -> None:
        words_df = flat_map_column(
            batch.rows.select("seq", "line"), "line", tokens, "word", "token_no"
        )
        counts_df = update_running_aggregates(
            batch, words_df, ["word"], ["seq", "token_no"], {"running_cnt": row_count()}
        )
        updates_table.append(counts_df, batch.id)

    run_stream(lines, output, process_batch, trigger, in_seq_order=True)
    return updates_table

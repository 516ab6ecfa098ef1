"""Tests that sink writes are atomic and idempotent, and that cleanup only deletes data created by the current run."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from eventlens.folders import BatchDirectories, releasing_scratch, create_scratch_dir
from eventlens.operators.partitioning import SLICE_NO
from eventlens.operators.reports import build_ranking_reports
from eventlens.plans.students.classes import write_slices
from eventlens.plans.text.words import count_words
from eventlens.sinks.tables import AppendTable, KeyedTable
from eventlens.sinks.text import TextSink
from eventlens.sources.tables import read_table
from eventlens.streaming.export import export_text
from tests.support import QUERIES, collect_sorted_rows


def test_append_is_atomic_and_idempotent(spark, output):
    table = AppendTable(output / "table")
    table.append(spark.range(2), 0)
    with pytest.raises(Exception, match="disk on fire"):
        table.append(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('disk on fire')) AS id"
            ),
            1,
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append(spark.range(2, 3), 1)
    table.append(spark.range(50), 1)
    assert collect_sorted_rows(spark.read.parquet(table.folder.path)) == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]


def test_rerun_is_idempotent_and_rejects_changed_input(landing, output):
    landing.add("text_lines", [(1, "a b")])
    for _ in range(2):
        assert collect_sorted_rows(
            count_words(landing.table("text_lines"), output)
        ) == [("a", 1), ("b", 1)]
    landing.add("text_lines", [(2, "a")])
    with pytest.raises(FileExistsError, match="other input"):
        count_words(landing.table("text_lines"), output)


def test_release_deletes_only_batches_from_current_run(output):
    BatchDirectories(output).publish_json(0, "from an earlier run")
    batches = BatchDirectories(output)
    for batch_id in range(3):
        batches.publish_json(batch_id, "from this run")
    batches.release(before=2)
    assert batches.ids() == [0, 2] and batches[0].read_json() == "from an earlier run"


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert Path(create_scratch_dir(spark).path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_cleanup_deletes_only_temporary_dirs_created_in_context(spark):
    existing_dir = create_scratch_dir(spark)
    with releasing_scratch():
        temp_dir = create_scratch_dir(spark)
        persistent_dir = create_scratch_dir(spark, lasting=True)
    assert [
        directory.exists() for directory in (existing_dir, temp_dir, persistent_dir)
    ] == [True, False, True]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session)


def test_keyed_table_handles_upserts_deletes_and_compaction(spark, output):
    table = KeyedTable(output, ["key"], partition_by=["part"], merge_every=2)
    snapshots = [
        {1: "a", None: "b"},
        {1: "c", None: "b", 2: "d"},
        {2: "d"},
        {},
        {None: "e", 2: "f"},
        {2: "f"},
        {3: "g"},
    ]
    previous_df = None
    for batch_id, snapshot in enumerate(snapshots):
        rows = [(key, value, key and key % 2) for key, value in snapshot.items()]
        current_df = spark.createDataFrame(rows, "key long, value string, part int")
        table.replace(previous_df, current_df, batch_id)
        assert dict(collect_sorted_rows(table.read().drop("part"))) == snapshot
        previous_df = current_df
    assert dict(collect_sorted_rows(table.read(before=2).drop("part"))) == snapshots[1]
    scanned_dirs = {
        re.search(r"[^/]+/batch_id=\d+", path)[0] for path in table.read().inputFiles()
    }
    assert scanned_dirs == {
        "_merged_2/batch_id=3",
        "_merged_1/batch_id=5",
        "output/batch_id=6",
    }


def test_streaming_text_export_is_idempotent(landing, output):
    landing.add("text_lines", [(1, "a\r\nb")])
    export_text(landing.stream("text_lines"), output)
    landing.add("text_lines", [(2, None)])
    for _ in range(2):
        sink = export_text(landing.stream("text_lines"), output)
    assert collect_sorted_rows(sink.read()) == [("1,a  b",), ("2,null",)]


def test_batch_text_export_is_idempotent(spark, output):
    for _ in range(2):
        sink = export_text(spark.range(2), output, label="n")
    assert collect_sorted_rows(sink.read()) == [("n> 0",), ("n> 1",)]
    with pytest.raises(FileExistsError, match="other input"):
        export_text(spark.range(3), output, label="n")


def test_reports_are_written_in_window_order_with_custom_labels(spark, output):
    ranking_rows = [
        (5000 * window, rank, f"/{rank}", 9 - rank)
        for window in (3, 1, 2)
        for rank in (2, 1)
    ]
    ranking_df = spark.createDataFrame(
        ranking_rows, "window_end_ms long, rank_no int, url string, cnt long"
    )
    TextSink(output).append_reports(
        build_ranking_reports(ranking_df, "url", ["until", "page", "100%"]), 0
    )
    text = "".join(
        path.read_text() for path in sorted(Path(output.path).glob("*/part-*"))
    )
    expected_body = "No 1: page = /1 100% = 8\nNo 2: page = /2 100% = 7\n"
    assert text == "".join(
        f"{'=' * 23}\nuntil 1970-01-01 00:00:{s:02}.0\n{expected_body}{'=' * 22}\n\n"
        for s in (5, 10, 15)
    )


def test_slices_preserve_all_records_and_colocate_each_class(spark, large_tables):
    sliced_df = QUERIES["students_by_class"](spark, str(large_tables))
    assert collect_sorted_rows(sliced_df.drop(SLICE_NO)) == collect_sorted_rows(
        read_table(spark, str(large_tables), "students")
    )
    assignments = sliced_df.select("classes", SLICE_NO).distinct().toPandas()
    classes_per_slice = assignments[SLICE_NO].value_counts()
    assert (
        assignments.classes.is_unique
        and sorted(classes_per_slice.index) == list(range(8))
        and classes_per_slice.max() <= len(assignments) / 4
    )


def test_write_slices_partitions_by_composite_key(spark, odd_tables, output):
    sliced_df = write_slices(
        read_table(spark, str(odd_tables), "students"),
        output,
        keys=["classes", "age"],
        slices=3,
    )
    assert (
        sliced_df.toPandas().groupby(["classes", "age"])[SLICE_NO].nunique() == 1
    ).all()
    assert {f"slice_no={slice_no}" for slice_no in range(3)} <= set(
        (output / "slices").names()
    )

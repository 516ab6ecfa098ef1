"""End-to-end CLI tests, from plain input files to output tables. All input data is synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from eventlens.catalog import JOBS
from eventlens.cli import build_parser, main
from eventlens.sinks.tables import AppendTable
from eventlens.streaming.quarantine import QUARANTINE_TABLE, InvalidRecordError
from tests.support import (
    QUERIES,
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


def write_input_files(input_dir: Path, *file_contents: str) -> str:
    input_dir.mkdir(exist_ok=True)
    for text in file_contents:
        file_index = len(os.listdir(input_dir))
        (input_dir / f"{file_index}.txt").write_text(text)
        os.utime(input_dir / f"{file_index}.txt", (file_index, file_index))
    return str(input_dir)


def test_every_job_requires_only_inputs_and_output():
    parser = build_parser()
    for name, job in JOBS.items():
        input_args = [f"--{key.replace('_', '-')}=in" for key in job.inputs]
        assert parser.parse_args([name, *input_args, "--output=out"]).command == name
    assert "hot-items" in parser.format_help()


def test_kafka_options_are_repeatable_and_allow_equals_signs():
    options = [
        "--kafka-option",
        "kafka.group.id=reports",
        "--kafka-option",
        "kafka.client.id=a=b",
    ]
    parsed = build_parser().parse_args(
        ["tail-topic", "--messages=broker:9092", "--output=out", *options]
    )
    assert dict(parsed.kafka_option) == {
        "kafka.group.id": "reports",
        "kafka.client.id": "a=b",
    }


def test_every_query_and_job_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert not [name for name in (*QUERIES, *JOBS) if f"`{name}`" not in docs_text]


def test_word_count_from_text_file(spark, tmp_path, output):
    main(
        [
            "word-count",
            "--lines",
            write_input_files(tmp_path / "in", "hello world\nhello spark\n"),
            "--output",
            output.path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/word_counts")) == [
        ("hello", 2),
        ("spark", 1),
        ("world", 1),
    ]


def test_running_word_count_numbers_lines_across_files_and_runs(tmp_path, output):
    for file_contents in (["a b\nb\n", "a\n"], ["b\n"]):
        main(
            [
                "running-word-count",
                "--lines",
                write_input_files(tmp_path / "in", *file_contents),
                "--output",
                output.path,
            ]
        )
    expected = [
        (1, 1, "a", 1),
        (1, 2, "b", 1),
        (2, 1, "b", 2),
        (3, 1, "a", 2),
        (4, 1, "b", 3),
    ]
    assert collect_sorted_rows(AppendTable(output / "word_updates").read()) == expected


def test_hot_items_from_single_csv_file(tmp_path, output):
    view_times_by_item = {
        1715: [0, 180, 330, 3600],
        2244074: [60, 240, 600],
        3611281: [120, 300],
        1256540: [540],
    }
    sorted_views = sorted(
        (epoch_s, item)
        for item, times in view_times_by_item.items()
        for epoch_s in times
    )
    input_dir = write_input_files(
        tmp_path / "in",
        "".join(f"1,{item},1,pv,{epoch_s}\n" for epoch_s, item in sorted_views),
    )
    main(
        [
            "hot-items",
            "--lines",
            f"{input_dir}/0.txt",
            "--output",
            output.path,
            "--top",
            "4",
            "--end-of-input",
        ]
    )
    rankings = collect_sorted_rows(AppendTable(output / "rankings").read())
    assert len(rankings) == 63
    assert [row[2:] for row in rankings if row[0] == 600_000] == [
        (1715, 3),
        (2244074, 2),
        (3611281, 2),
        (1256540, 1),
    ]


def test_hot_items_from_sample_csv_files_matches_reference_sql(
    tmp_path, sample_tables, output
):
    lines = [
        f"{line}\n"
        for _, line in collect_sorted_rows(
            run_sql("SELECT seq, line FROM behavior_lines", sample_tables)
        )
    ]
    input_dir = write_input_files(
        tmp_path / "in",
        *["".join(lines[start : start + 1000]) for start in range(0, len(lines), 1000)],
    )
    main(
        [
            "hot-items",
            "--lines",
            input_dir,
            "--output",
            output.path,
            "--files-per-batch",
            "6",
            "--end-of-input",
        ]
    )
    assert_matches_sql(
        AppendTable(output / "rankings").read(),
        get_reference_sql("hot_items"),
        sample_tables,
    )


def test_sensor_stats_from_csv_files_writes_stats_and_changelog(tmp_path, output):
    input_dir = write_input_files(
        tmp_path / "in",
        "s1,15,35.8\ns6,21,15.4\ns1,24,34.5\n",
        "s1,25,34.6\nwarm\ns1,35,37.1\ns1,26,0\n",
    )
    args = [
        "--readings",
        input_dir,
        "--readings-format",
        "text",
        "--files-per-batch",
        "1",
        "--end-of-input",
    ]
    for _ in range(2):
        main(["sensor-stats", *args, "--output", output.path])
    expected_stats = [
        ("s1", 20_000, 1, 35.8),
        ("s1", 30_000, 2, 34.55),
        ("s1", 40_000, 1, 37.1),
        ("s6", 30_000, 1, 15.4),
    ]
    assert collect_sorted_rows(AppendTable(output / "stats").read()) == expected_stats
    assert collect_sorted_rows(AppendTable(output / "changelog").read()) == [
        (True, *row) for row in expected_stats
    ]
    assert collect_sorted_rows(AppendTable(output / QUARANTINE_TABLE).read()) == [
        ("1.txt", 5, "warm", "too_few_fields")
    ]


def test_strict_load_fails_before_writing_and_non_strict_rerun_succeeds(
    tmp_path, output
):
    input_dir = write_input_files(tmp_path / "in", "1,2,3,pv,86400\n1,2,x,pv,0\n")
    args = ["load-clicks", "--lines", input_dir, "--output", output.path]
    with pytest.raises(InvalidRecordError, match="bad_id"):
        main([*args, "--strict"])
    assert not (output / "clicks").exists()
    main(args)
    assert (
        AppendTable(output / "clicks").read().count()
        == AppendTable(output / QUARANTINE_TABLE).read().count()
        == 1
    )
    assert (output / "clicks/batch_id=0/event_date=1970-01-02").exists()


def test_line_counts_reconcile_with_input(spark, tmp_path, output):
    clicks_dir = write_input_files(tmp_path / "clicks", "1,2,3,pv,4\n\n1,2,3,pv,5\n")
    log_dir = write_input_files(tmp_path / "log", "a b\n")
    main(
        [
            "validate-lines",
            "--click-lines",
            clicks_dir,
            "--log-lines",
            log_dir,
            "--output",
            output.path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/line_counts")) == [
        ("access_log", "accepted", 0),
        ("access_log", "too_few_fields", 1),
        ("behavior_lines", "accepted", 2),
        ("behavior_lines", "blank", 1),
    ]


def test_query_command_writes_result(spark, landing, output):
    landing.add("text_lines", [(1, "hello spark")])
    main(
        [
            "query",
            "first_token",
            "--tables",
            str(landing.folder),
            "--output",
            output.path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output.path)) == [(1, "hello")]

"""Helpers for landing input files and for comparing results with DuckDB."""

from __future__ import annotations

import importlib.util
import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.catalog import queries
from eventlens.sources.tables import SCHEMAS, read_table, stream_table

QUERIES = queries()


class LandingZone:
    """A directory of Parquet tables that simulates files arriving one at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = folder
        self._files = 0

    def add(self, feed: str, rows: Sequence[tuple]) -> None:
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[feed]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        self._files += 1
        path = self.folder / f"{feed}.parquet" / f"{self._files:04}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(table, temp_path)
        os.utime(temp_path, (self._files, self._files))
        temp_path.rename(path)

    def table(self, feed: str) -> DataFrame:
        return read_table(self.spark, str(self.folder), feed)

    def stream(self, feed: str) -> DataFrame:
        return stream_table(self.spark, str(self.folder), feed)


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL that defines a query's expected result, or None if it has none."""
    module_name = QUERIES[query_name].__module__.removesuffix("queries") + "spec_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def run_sql(sql: str, tables_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for feed in SCHEMAS:
            path = tables_dir / f"{feed}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(feed)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: Path) -> int:
    """Assert that columns, types and rows match DuckDB, with a tolerance for doubles only. Return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert actual.column_names == expected.column_names
    assert [data_type.id for data_type in actual.schema.types] == [
        data_type.id for data_type in expected.schema.types
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    return actual.num_rows


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, check: Callable[[Any], None]
) -> Iterator[dict[Hashable, Future]]:
    """Run ``check`` in a thread pool for every selected ``case`` of a test module, and yield the futures by case.

    On small inputs, planning and scheduling dominate a Spark job's runtime, so running cases concurrently saves minutes.
    """
    selected_items = [
        item
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {
            item.callspec.params["case"]: pool.submit(
                check, item.callspec.params["case"]
            )
            for item in selected_items
        }
    finally:
        pool.shutdown(cancel_futures=True)

"""Entry points that run the student jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.folders import create_scratch_dir
from eventlens.operators.rows import union_by_name
from eventlens.plans.students import classes, wall_clock
from eventlens.sources.tables import read_table, stream_table


def students_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records to eight partitions keyed by class and read them back."""
    return classes.write_slices(
        read_table(spark, tables_dir, "students"), create_scratch_dir(spark)
    )


def rolling_max_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the running maximum age per class for each streamed record, in both variants."""
    variant_tables = classes.trace_age_extreme(
        stream_table(spark, tables_dir, "students"), create_scratch_dir(spark)
    )
    return union_by_name(*[table.read() for table in variant_tables.values()])


def rolling_min_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the running minimum age per class for each stored record, in both variants."""
    return classes.replay_age_extreme(read_table(spark, tables_dir, "students"))


def rolling_pairwise_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the running pairwise average of grades per class for each record."""
    return classes.trace_class_fold(
        stream_table(spark, tables_dir, "students"), create_scratch_dir(spark)
    ).read()


def wall_clock_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each class's records over tumbling, sliding and session windows in processing time."""
    return wall_clock.track_class_activity(
        stream_table(spark, tables_dir, "students"), create_scratch_dir(spark)
    ).read()

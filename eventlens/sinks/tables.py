"""Parquet tables written one batch at a time. Writes are idempotent per batch ID."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.folders import BatchDirectories, HadoopPath
from eventlens.operators.changelog import IS_ADD, to_changelog, compute_changelog
from eventlens.operators.joins import semi_join, anti_join
from eventlens.operators.rows import union_by_name
from eventlens.session import get_shuffle_partitions

BATCH_ID = "batch_id"
MAX_LISTED_PARTITIONS = 1000

_LAYOUT = "_layout.json"
_KEYS = "_keys.json"
_BUCKET = "_bucket"
_BUCKET_COUNT = "_buckets.json"
_MERGE_TIERS = 3


def write_once(
    rows: DataFrame, path: HadoopPath, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows to a plain Parquet directory and read them back.

    An existing directory is never overwritten. Raises ``FileExistsError`` if it contains different rows.
    """
    is_new = path.publish(rows.write.partitionBy(*partition_by).parquet)
    stored_df = (
        path.spark.read.schema(rows.schema).parquet(path.path).select(*rows.columns)
    )
    if not is_new:
        require_same_rows(path, stored_df, rows)
    return stored_df


def require_same_rows(path: HadoopPath, stored_df: DataFrame, rows: DataFrame) -> None:
    """Raise ``FileExistsError`` if a rerun's ``rows`` differ from ``stored_df`` in row count or checksum."""
    checksum = F.count("*"), F.sum(
        F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)")
    )
    if (
        stored_df.agg(*checksum).first()
        != rows.toDF(*stored_df.columns).agg(*checksum).first()
    ):
        raise FileExistsError(
            f"{path} was built from other input or settings; use a new output"
        )


class AppendTable:
    """An append-only table, readable by any Parquet reader as a table partitioned by ``batch_id``."""

    def __init__(self, path: HadoopPath, partition_by: Sequence[str] = ()):
        self.folder = path
        self.partition_by = list(partition_by)
        self.batches = BatchDirectories(path)

    def declare(self, template_df: DataFrame) -> None:
        """Persist the schema so that the table can be read before it has any data files."""
        (self.folder / _LAYOUT).publish_json(template_df.schema.jsonValue())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self.declare(rows)
        self.batches.publish(
            batch_id, rows.write.partitionBy(*self.partition_by).parquet
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch if ``batch_id`` is given."""
        return self.read_batches(None if batch_id is None else [batch_id]).drop(
            BATCH_ID
        )

    def read_batches(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        schema_path = self.folder / _LAYOUT
        if not schema_path.exists():
            raise FileNotFoundError(f"nothing has been written to {self.folder} yet")
        schema = StructType.fromJson(schema_path.read_json()).add(BATCH_ID, "long")
        paths = (
            [self.batches[batch_id].path for batch_id in batch_ids]
            if batch_ids
            else [self.folder.path]
        )
        df = (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )
        df = df.select(*schema.names)
        return df if batch_ids is None or batch_ids else df.limit(0)


class KeyedTable:
    """A merge-on-read table that adds upserts and deletes by key to plain Parquet.

    Each batch writes only the changed rows, and reads return the latest version of each key. To limit read
    amplification, every ``merge_every`` batches are also compacted into one batch in the next tier, which is compacted
    the same way. Columns with a leading underscore are used only for partitioning and are hidden from readers.
    """

    def __init__(
        self,
        path: HadoopPath,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        merge_every: int = 20,
    ):
        self.folder = path
        self.keys = list(keys)
        self._changes = AppendTable(path, partition_by)
        compacted_tiers = [
            AppendTable(path / f"_merged_{tier}", partition_by)
            for tier in range(1, _MERGE_TIERS + 1)
        ]
        self._tiers = [self._changes, *compacted_tiers]
        self._merge_every = merge_every

    @staticmethod
    def open(path: HadoopPath) -> KeyedTable:
        """Open an existing table for reading."""
        return KeyedTable(path, (path / _KEYS).read_json())

    def declare(self, template_df: DataFrame) -> None:
        """Persist the keys and schema so that the table can be read before its first batch."""
        (self.folder / _KEYS).publish_json(self.keys)
        self._changes.declare(self._placed(to_changelog(template_df)))

    def batch_ids(self) -> list[int]:
        """Return the IDs of the batches applied so far."""
        return self._changes.batches.ids()

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        self._write(to_changelog(rows), batch_id)

    def apply(self, changelog: DataFrame, batch_id: int) -> None:
        """Apply a changelog: an addition upserts its key, and a retraction with no matching addition deletes it."""
        self._write(self._greatest_per_key(changelog, IS_ADD), batch_id)

    def replace(self, old: DataFrame | None, new: DataFrame, batch_id: int) -> None:
        """Replace the ``old`` rows, if any, with the ``new`` rows, writing only the difference."""
        if old is None:
            self.upsert(new, batch_id)
        else:
            self.apply(compute_changelog(old, new), batch_id)

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before batch ``before``.

        ``key_filter`` filters rows by key before versions are merged. The oldest batch is usually a large backfill, so
        it is only anti-joined against the later batches rather than deduplicated with them.
        """
        key_filter = key_filter or (lambda rows: rows)
        (tier, batch_ids), *newer_parts = self._parts(before) or [(self._changes, [])]
        df = key_filter(tier.read_batches(batch_ids[:1]))
        delta_dfs = [
            table.read_batches(ids)
            for table, ids in [(tier, batch_ids[1:]), *newer_parts]
            if ids
        ]
        if delta_dfs:
            updates_df = key_filter(union_by_name(*delta_dfs))
            df = anti_join(df, updates_df, self.keys).unionByName(
                self._greatest_per_key(updates_df, BATCH_ID)
            )
        return df.filter(F.col(IS_ADD)).drop(
            IS_ADD, BATCH_ID, *[name for name in df.columns if name[0] == "_"]
        )

    def lookup(
        self, lookup_df: DataFrame, keys: Sequence[str], before: int
    ) -> DataFrame | None:
        """Return stored rows that match ``lookup_df`` on ``keys``, or None if no batch precedes ``before``.

        Partitions are pruned on any key that is a partition column.
        """
        if not self._changes.batches.ids(before):
            return None
        keys_df, partition_filter = self._placed(lookup_df.select(*keys)), F.lit(True)
        for name in set(keys_df.columns).intersection(self._changes.partition_by):
            partition_filter &= _build_partition_filter(keys_df, name)
        return self.read(
            before,
            lambda rows: semi_join(rows.filter(partition_filter), lookup_df, keys),
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the hidden partition columns, which must be derived from the keys."""
        return rows

    def _parts(self, before: int | None) -> list[tuple[AppendTable, list[int]]]:
        """Return the fewest stored batches that cover all changes, grouped by tier, oldest first.

        A compacted batch has the ID of the last batch it includes.
        """
        parts, last_covered_id = [], float("-inf")
        for tier in reversed(self._tiers):
            if batch_ids := [
                batch_id
                for batch_id in tier.batches.ids(before)
                if batch_id > last_covered_id
            ]:
                parts.append((tier, batch_ids))
                last_covered_id = batch_ids[-1]
        return parts

    def _greatest_per_key(self, rows: DataFrame, order_col: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(order_col))
        )
        return (
            rows.withColumn("_place", row_number)
            .filter(F.col("_place") == 1)
            .drop("_place")
        )

    def _write(self, changelog: DataFrame, batch_id: int) -> None:
        (self.folder / _KEYS).publish_json(self.keys)
        self._changes.append(self._placed(changelog), batch_id)
        for tier, next_tier in pairwise(self._tiers):
            uncompacted_ids = dict(self._parts(batch_id + 1)).get(tier, [])
            if len(uncompacted_ids) < self._merge_every:
                break
            next_tier.append(
                self._greatest_per_key(
                    tier.read_batches(uncompacted_ids), BATCH_ID
                ).drop(BATCH_ID),
                batch_id,
            )


class BucketedTable(KeyedTable):
    """A keyed table hash-partitioned on the full key, so that a lookup reads only the buckets it needs.

    The first write fixes the bucket count at the session's number of shuffle partitions. Each bucket then matches one
    shuffle partition of an aggregation by the key, so a batch adds at most one file per bucket.
    """

    def __init__(self, path: HadoopPath, keys: Sequence[str]):
        super().__init__(path, keys, [_BUCKET])

    def _placed(self, rows: DataFrame) -> DataFrame:
        bucket_count_path = self.folder / _BUCKET_COUNT
        bucket_count_path.publish_json(get_shuffle_partitions(rows.sparkSession))
        return rows.withColumn(
            _BUCKET, F.pmod(F.hash(*self.keys), F.lit(bucket_count_path.read_json()))
        )


def _build_partition_filter(keys_df: DataFrame, name: str) -> Column:
    """Build a filter on a partition column: an IN list if ``keys_df`` has few values, otherwise a min/max range."""
    partition_col = F.concat_ws("", F.col(name).cast("string"))
    partition_values = (
        keys_df.select(partition_col).distinct().take(MAX_LISTED_PARTITIONS + 1)
    )
    if len(partition_values) <= MAX_LISTED_PARTITIONS:
        return partition_col.isin([row[0] for row in partition_values])
    return (
        F.col(name).between(*keys_df.agg(F.min(name), F.max(name)).first())
        | F.col(name).isNull()
    )

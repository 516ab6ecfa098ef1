"""Skew-aware and null-safe joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.folders import materialize
from eventlens.operators.bloom import build_bloom_filter, probe_bloom_filter
from eventlens.operators.rows import unique_column_name
from eventlens.operators.skew import key_hash, estimate_distributions
from eventlens.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20
# A Bloom filter of this many keys takes 20 MB.
MAX_SCREENED_KEYS = 16_000_000

_BITS_PER_KEY = 10
_ROW_BYTES = 96


class SaltedJoinSide:
    """The large side of many-to-one joins, with hot keys salted across all shuffle partitions.

    The rows, which should be distinct, are scanned once to detect hot keys. The salt is a hash of the whole row, or of
    its ``spread_by`` columns, so it is deterministic across task retries. On the other side, only rows matching a hot
    key are replicated for every salt value.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
    ):
        self._rows = rows
        self._keys = list(keys)
        self._every_salt = None
        self._salt = unique_column_name(rows, "_salt")
        [distribution] = estimate_distributions(rows, [key_hash(keys)])
        if distribution.hot:
            num_salts = F.when(
                key_hash(keys).isin(distribution.hot),
                get_shuffle_partitions(rows.sparkSession),
            ).otherwise(1)
            self._rows = rows.withColumn(
                self._salt,
                F.pmod(F.xxhash64(*spread_by or rows.columns), num_salts).cast("int"),
            )
            self._every_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def join(
        self, lookup_df: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join to a DataFrame that has one or a few rows per key and join keys of the same types.

        Right and full joins also return unmatched replicas of hot-key rows, so aggregate their result. The other
        join types accept an additional ``condition``.
        """
        keys = self._keys
        if self._every_salt is not None:
            lookup_df, keys = lookup_df.withColumn(self._salt, self._every_salt), [
                *keys,
                self._salt,
            ]
        if condition is None:
            return self._rows.join(lookup_df, keys, how).drop(self._salt)
        key_aliases = {key: f"_partner_{key}" for key in keys}
        conditions = [
            condition,
            *[F.col(key) == F.col(alias) for key, alias in key_aliases.items()],
        ]
        return self._rows.join(
            lookup_df.withColumnsRenamed(key_aliases), conditions, how
        ).drop(self._salt, *key_aliases.values())


def salted_join(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a single many-to-one join with hot keys salted; see :class:`SaltedJoinSide`."""
    return SaltedJoinSide(large_df, keys).join(lookup_df, how)


def shuffled(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a DataFrame with one row per key, regardless of either side's estimated size.

    A broadcast would send the whole table through the driver. This way, each task hashes only its own partition.
    """
    return lookup_df.hint("shuffle_hash")


class LookupTable:
    """The smaller side of inner and left joins, materialized to scratch space so that its size can be estimated.

    It is broadcast if its size, including ``extra_bytes`` per row for strings or arrays, is at most
    ``MAX_BROADCAST_BYTES``. Otherwise both sides are shuffled, with the larger side's hot keys salted. For inner joins
    with up to ``MAX_SCREENED_KEYS`` keys, a Bloom filter drops most unmatched rows before the shuffle.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], extra_bytes: Column | int = 0
    ):
        self.rows = materialize(rows)
        self._keys = list(keys)
        self.count, size_bytes = self.rows.agg(
            F.count("*"), F.sum(F.lit(_ROW_BYTES).cast("long") + extra_bytes)
        ).first()
        self._fits = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(
        self, large_df: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        if self._fits:
            return large_df.join(F.broadcast(self.rows), self._keys, how)
        if how == "inner" and self.count <= MAX_SCREENED_KEYS:
            large_df = materialize(self._screen(large_df))
        return SaltedJoinSide(large_df, self._keys, spread_by).join(self.rows, how)

    def count_matches(self, large_df: DataFrame) -> DataFrame:
        """Return the lookup rows (one per key) found in ``large_df``, with their ``count``. Shuffles only counts."""
        if self._fits:
            return (
                self.join(large_df.select(*self._keys))
                .groupBy(*self.rows.columns)
                .count()
            )
        return self.rows.join(large_df.groupBy(*self._keys).count(), self._keys)

    def _screen(self, large_df: DataFrame) -> DataFrame:
        hashed_key = F.xxhash64(
            *[F.col(name).cast(self.rows.schema[name].dataType) for name in self._keys]
        ).alias("key")
        bloom_df = F.broadcast(
            materialize(
                build_bloom_filter(self.rows.select(hashed_key), "key", _BITS_PER_KEY)
            )
        )
        probed_df = probe_bloom_filter(
            large_df.select(hashed_key, F.struct("*").alias("row")),
            "key",
            bloom_df,
            "passes",
        )
        return probed_df.filter("passes").select("row.*")


def _join_on_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    distinct_keys_df = others.select(
        *[F.col(key).alias(f"_wanted_{key}") for key in keys]
    ).distinct()
    return rows.join(
        distinct_keys_df,
        [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys],
        how,
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``others``, using null-safe equality."""
    return _join_on_keys(rows, others, keys, "left_semi")


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``others``, using null-safe equality."""
    return _join_on_keys(rows, others, keys, "left_anti")

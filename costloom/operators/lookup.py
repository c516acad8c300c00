"""Join a lookup table of any size to a large DataFrame, handling skewed join keys."""

import operator
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics
from costloom.settings import broadcast_limit, shuffle_partitions

# Each salt bucket of a hot key holds at most this fraction of an average shuffle partition.
_SALT_PARTITION_FRACTION = 0.25

# A stream's keys cannot be counted in advance, so every key gets this many salt buckets.
_STREAMING_SALT_BUCKETS = 16

# The fraction of the broadcast limit that a Bloom filter may use, and the approximate memory per 64-bit word.
_BLOOM_FILTER_FRACTION = 0.25
_BLOOM_WORD_BYTES = 48


class _SkewJoinPlan(NamedTuple):
    """A large table's most used entries to broadcast (`busiest`), its remaining keys, and the hot keys to salt."""

    busiest: DataFrame
    others: DataFrame
    hot_keys: DataFrame


class Lookup:
    """A materialized lookup table with one or a few rows per key, whose size determines the join strategy.

    A table that fits the broadcast limit uses a broadcast join. A larger one uses a shuffle join in
    which hot keys are salted.

    `census` gives the key distribution of the input rows, as the key columns and a `line_count`.
    Pass it if those counts already exist; otherwise a large lookup counts the rows itself. `path` is
    passed to `materialize`. A job with many lookups gives each a `share` of the broadcast limit.

    `wide_rows` selects a shuffle hash join to avoid a sort, provided each partition of the table fits that limit.
    If `census` is also given, a join restricted by `only` broadcasts as many of the most frequent keys as fit,
    and shuffles only the rows that may match one of the table's remaining keys.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        census: DataFrame | None = None,
        path: str | None = None,
        share: float = 1.0,
        wide_rows: bool = False,
    ):
        self.keys = list(keys)
        self.census = census
        self.table, self.n_rows, size = materialize_with_metrics(
            table, F.count("*"), F.sum(_estimate_row_bytes(table)), path=path
        )
        self.is_empty = not self.n_rows
        size = size or 0
        limit = share * broadcast_limit(table.sparkSession)
        self.is_small = size <= limit
        self.is_hashed = wide_rows and size <= limit * shuffle_partitions(
            table.sparkSession
        )
        self._is_divided = (
            wide_rows
            and census is not None
            and limit * _BLOOM_FILTER_FRACTION >= _BLOOM_WORD_BYTES
        )
        self._limit = limit

    def attach(
        self,
        df: DataFrame,
        only: Column | None = None,
        spread_by: str = "line_id",
        where: Sequence[Column] = (),
    ) -> DataFrame:
        """Left-join the table's non-key columns onto `df`.

        Rows for which `only` is not true get nulls and are never shuffled, which costs a second scan with a large
        lookup. `spread_by` names a column that varies within each key. The salt is a hash of that column instead
        of a random value, so task retries partition rows deterministically. `where` holds additional join
        conditions, which may reference both sides.
        """
        if self.is_small:
            return _left_join(
                df,
                F.broadcast(self.table),
                self.keys,
                where if only is None else [only, *where],
            )
        if only is None:
            return self._salted_join(df, spread_by, where)
        if self._is_divided:
            return self._divided_join(df, only, spread_by, where)
        passthrough = df.where(~only.eqNullSafe(True))
        return self._salted_join(df.where(only), spread_by, where).unionByName(
            passthrough, allowMissingColumns=True
        )

    def _divided_join(
        self, df: DataFrame, only: Column, spread_by: str, where: Sequence[Column]
    ) -> DataFrame:
        """Broadcast-join the most frequent keys and shuffle-join the rest.

        Shuffled rows are joined to the full table, so Bloom filter false positives are harmless.
        """
        broadcast_table, shuffle_keys, hot_keys = self._division
        marked = mark_candidates(df, shuffle_keys, "_moves")
        needs_shuffle = (only & F.col("_moves")).eqNullSafe(True)
        unshuffled = _left_join(
            marked.where(~needs_shuffle),
            F.broadcast(broadcast_table),
            self.keys,
            [only, *where],
        )
        shuffled = self._salted_join(
            marked.where(only).where("_moves"), spread_by, where, hot_keys
        )
        return shuffled.unionByName(unshuffled).drop("_moves")

    @cached_property
    def _division(self) -> _SkewJoinPlan:
        """The skew join plan. Keys are banded by frequency, so the driver collects at most a few thousand rows."""
        grouped = self.census.dropna(subset=self.keys).groupBy(self.keys)
        key_counts = materialize(grouped.agg(F.sum("line_count").alias("line_count")))
        band = 16 * F.floor(4 * F.log2("line_count")) + F.pmod(F.hash(*self.keys), 16)
        key_bands = key_counts.select(*self.keys, band.alias("_band"))
        banded = materialize(
            self.table.join(key_bands, self.keys, "left").fillna({"_band": -1})
        )
        sizes = sorted(
            banded.groupBy("_band")
            .agg(F.sum(_estimate_row_bytes(banded.drop("_band"))))
            .collect(),
            reverse=True,
        )
        n_broadcast = sum(
            total <= self._limit * (1 - _BLOOM_FILTER_FRACTION)
            for total in accumulate(size for _, size in sizes)
        )
        is_broadcast = F.col("_band") > sizes[n_broadcast][0]
        shuffle_keys = banded.where(~is_broadcast).select(self.keys)
        shuffle_counts = mark_candidates(key_counts, shuffle_keys, "_moves").where(
            "_moves"
        )
        return _SkewJoinPlan(
            banded.where(is_broadcast).drop("_band"),
            shuffle_keys,
            _find_hot_keys(shuffle_counts, self.keys),
        )

    def _salted_join(
        self,
        df: DataFrame,
        spread_by: str,
        where: Sequence[Column],
        hot_keys: DataFrame | None = None,
    ) -> DataFrame:
        with_buckets = self._plan_pieces(df, hot_keys)
        n_buckets = F.col("_pieces")
        row_hash = F.xxhash64(spread_by)
        # Rows with a null join key never match, so they can go to any partition.
        has_key = reduce(operator.and_, map(F.isnotnull, self.keys))
        salted = with_buckets(df).withColumn(
            "_salt", F.when(has_key, F.pmod(row_hash, n_buckets)).otherwise(row_hash)
        )
        exploded = with_buckets(self.table).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
        )
        exploded = exploded.hint("shuffle_hash") if self.is_hashed else exploded
        return _left_join(
            salted.drop("_pieces"),
            exploded.drop("_pieces"),
            [*self.keys, "_salt"],
            where,
        ).drop("_salt")

    def _plan_pieces(
        self, df: DataFrame, hot_keys: DataFrame | None
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds `_pieces`, the number of salt buckets per key, to either side of the join."""
        if self.census is None and df.isStreaming:
            return lambda side: side.withColumn(
                "_pieces", F.lit(_STREAMING_SALT_BUCKETS)
            )
        line_counts = (
            df.withColumn("line_count", F.lit(1))
            if self.census is None
            else self.census
        )
        hot_keys = F.broadcast(
            _find_hot_keys(line_counts, self.keys) if hot_keys is None else hot_keys
        )
        is_hot = F.xxhash64(*self.keys) == F.col("_hash")
        return (
            lambda side: side.join(hot_keys, is_hot, "left")
            .drop("_hash")
            .fillna({"_pieces": 1})
        )


def mark_candidates(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Set `flag_col` on every row that matches one of `keys`, without shuffling `df`. False positives are possible.

    The keys are broadcast as a blocked Bloom filter of bounded size, in which each key sets three bits of one word.
    """
    n_words = max(
        int(broadcast_limit(df.sparkSession) * _BLOOM_FILTER_FRACTION)
        // _BLOOM_WORD_BYTES,
        1,
    )
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6, 12)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, position) for position in positions],
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), n_words)
    # Equal values have equal hashes only if they have the same type.
    cast_keys = keys.select(
        [F.col(name).try_cast(df.schema[name].dataType) for name in keys.columns]
    )
    bloom_filter = cast_keys.groupBy(word_index.alias("_place")).agg(
        F.bit_or(mask).alias("_word")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_place"), "left")
    return joined.withColumn(
        flag_col, F.col("_word").bitwiseAND(mask).eqNullSafe(mask)
    ).drop("_place", "_word")


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the memory, in bytes, that a row uses in a hash table."""
    text = F.concat_ws("", *[table[name].cast("string") for name in table.columns])
    return F.octet_length(text) + 16 * len(table.columns)


def _find_hot_keys(census: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and the number of salt buckets of each hot key.

    A hot key fills more than a quarter of an average partition, so there are at most four per shuffle partition.
    """
    counts = (
        census.dropna(subset=keys)
        .groupBy(F.xxhash64(*keys).alias("_hash"))
        .agg(F.sum("line_count").alias("n"))
    )
    bucket_size = counts.agg(
        F.sum("n") * _SALT_PARTITION_FRACTION / shuffle_partitions(census.sparkSession)
    ).scalar()
    bucket_counts = counts.select(
        "_hash", F.ceil(F.col("n") / bucket_size).alias("_pieces")
    )
    return materialize(bucket_counts.where(F.col("_pieces") > 1))


def _left_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    conditions: Sequence[Column] = (),
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return df.join(
        table.withColumnsRenamed(aliases), [*key_conditions, *conditions], "left"
    ).drop(*aliases.values())

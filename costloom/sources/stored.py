"""Parquet tables that the jobs own and update in place."""

import dataclasses
import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from costloom import files
from costloom.session import enable_concurrent_writers

Transform = Callable[[DataFrame], DataFrame]

_INTENT_SCHEMA = StructType(
    [StructField("partitions", StringType()), StructField("state", StringType())]
)


@dataclass(frozen=True)
class StoredTable:
    """A file-based table with an explicit schema and Hive-style (`column=value`) partitioning.

    Partitions are replaced using Spark's dynamic partition overwrite, which commits only after all tasks have
    succeeded. A failed job therefore leaves the existing rows intact, and a job may read the partitions that it
    overwrites. The commit itself is not atomic, so use `rewrite` for data that cannot be rebuilt from another source.
    A table supports only one writer at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def has_partition(self, *values: object) -> bool:
        return self._first_file(self._folder(*values)) is not None or values in map(
            _as_partition_tuple, self._pending()
        )

    def partitions(self) -> list[str]:
        """List the values of the first partition column as strings, parsed from the directory names."""
        stored_values = {
            folder.rpartition("=")[2]
            for folder in files.glob_paths(self.spark, self._folder("*"))
        }
        return sorted(
            stored_values.union(str(_as_partition_tuple(p)[0]) for p in self._pending())
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, identified by their leading partition values.

        A missing table or partition reads as empty, and file listing is skipped for other partitions. An interrupted
        rewrite reads as if it had completed, but that DataFrame is only valid until the next write. Callers that
        write back what they read must call `finish_rewrite` first.
        """
        requested_paths = (
            [self.path]
            if partitions is None
            else sorted({self._folder(*_as_partition_tuple(p)) for p in partitions})
        )
        existing_paths = [
            folder for folder in requested_paths if files.exists(self.spark, folder)
        ]
        reader = self.spark.read.option("basePath", self.path)
        df = (
            self._scan(reader, existing_paths).select(*self.schema.names)
            if existing_paths
            else self.rows_of([])
        )
        if pending := self._pending():
            return df.where(~self.is_in(pending)).union(self._staged.read(partitions))
        return df

    def is_in(self, partitions: Collection) -> Column:
        """Build a predicate for rows in the given partitions, each identified by all of its partition values."""
        return F.concat_ws("/", *self.partition_by).isin(
            ["/".join(map(str, _as_partition_tuple(p))) for p in partitions]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. `rows` must not read from this table."""
        self.finish_rewrite()
        self._save(rows, "overwrite", partitionOverwriteMode="static")

    def append(self, rows: DataFrame) -> None:
        self.finish_rewrite()
        self._save(rows, "append")

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection = (),
        keep: Transform | None = None,
    ) -> None:
        """Overwrite the partitions present in `rows`, leaving the others unchanged.

        Partitions listed in `partitions` are overwritten even if `rows` has no data for them. With multiple
        partition columns, each entry is a tuple of all its partition values. `keep` selects the existing rows
        of the listed partitions to retain alongside the new ones.
        """
        if keep is None:
            self.finish_rewrite()
            self._swap(rows, partitions)
        else:
            self.rewrite(
                partitions,
                lambda existing_df: keep(existing_df).unionByName(
                    rows.select(*self.schema.names)
                ),
            )

    def delete_where(
        self, condition: Column | str, then: Callable[[list], None] | None = None
    ) -> list:
        """Delete the rows for which `condition` is true, and return the affected partitions.

        Rerun an interrupted delete to complete it. See `rewrite` for the `then` callback.
        """
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        recovered_partitions = self.finish_rewrite(then)
        # Predicate pushdown only works on the plain condition, without the null-safe wrapper.
        if affected_partitions := self.partitions_of(self.read().where(predicate)):
            self.rewrite(
                affected_partitions,
                lambda existing_df: existing_df.where(~predicate.eqNullSafe(True)),
                then,
            )
            return sorted({*recovered_partitions, *affected_partitions})
        return recovered_partitions

    def rewrite(
        self,
        partitions: Collection,
        transform: Transform,
        then: Callable[[list], None] | None = None,
    ) -> None:
        """Rewrite the given partitions by applying `transform`, without losing data if the run is interrupted.

        The new rows are written to a staging table and committed by a single-file intent record. Only then are the
        partitions overwritten. After a failure, the next writer finds the record and completes the overwrite. The
        `then` callback is called with the partitions before the record is cleared, so it is also retried on recovery.
        """
        self.finish_rewrite(then)
        self._staged.replace(transform(self.read(partitions)))
        self._intent.replace(
            self._intent.rows_of([(json.dumps(list(partitions)), "pending")])
        )
        self._apply_staged(list(partitions), then)

    def finish_rewrite(self, then: Callable[[list], None] | None = None) -> list:
        """Complete a rewrite that was interrupted after writing its intent record, and return its partitions."""
        if pending := self._pending():
            self._apply_staged(pending, then)
        return pending

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        is_delete: Column | None = None,
    ) -> list:
        """Upsert or delete rows by key, and return the rewritten partitions. The key must determine the partition.

        The merge is idempotent. Given a streaming `batch_id`, a retry also restores any partition that was lost
        because the first attempt failed partway through overwriting it.
        """
        self.finish_rewrite()
        changed_keys_df = changes_df.select(*keys).alias("changed")
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"changed.{key}")) for key in keys
        ]
        affected_partitions = self.partitions_of(changes_df)
        if affected_partitions:
            unchanged_df = (
                self.read(affected_partitions)
                .alias("stored")
                .join(changed_keys_df, join_condition, "left_anti")
            )
            upserts_df = (
                changes_df if is_delete is None else changes_df.where(~is_delete)
            )
            merged_df = unchanged_df.unionByName(
                upserts_df.select(*self.schema.names)
            ).hint("rebalance", *self.partition_by)
            self.replace_partitions(
                (
                    merged_df
                    if batch_id is None
                    else self._written_ahead(merged_df, batch_id)
                ),
                affected_partitions,
            )
        return affected_partitions

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the sorted distinct values of the first partition column in `rows`, such as its months."""
        return sorted(
            row[0] for row in rows.select(self.partition_by[0]).distinct().collect()
        )

    def rows_of(self, values: Sequence[tuple]) -> DataFrame:
        """Build a small literal DataFrame with this table's schema. Unlike `createDataFrame`, this starts no Python task."""
        rows = F.array(
            *[F.struct(*map(F.lit, row)).cast(self.schema) for row in values]
        ).cast(ArrayType(self.schema))
        return (
            self.spark.range(1, numPartitions=1)
            .select(F.inline(rows))
            .limit(len(values))
        )

    @property
    def _staged(self) -> "StoredTable":
        return dataclasses.replace(self, path=f"{self.path}_rewrite/rows")

    @property
    def _intent(self) -> "StoredTable":
        return StoredTable(
            self.spark, f"{self.path}_rewrite/intent", _INTENT_SCHEMA, ["state"]
        )

    def _pending(self) -> list:
        if not (self._intent.exists() and self._intent.has_partition("pending")):
            return []
        return [
            tuple(p) if isinstance(p, list) else p
            for p in json.loads(self._intent.read().first()[0])
        ]

    def _apply_staged(
        self, partitions: list, then: Callable[[list], None] | None
    ) -> None:
        self._swap(self._staged.read(), partitions)
        if then:
            then(partitions)
        for table in (self._intent, self._staged):
            table.replace(table.rows_of([]))

    def _swap(self, rows: DataFrame, partitions: Collection) -> None:
        old_files = {
            folder: self._first_file(folder)
            for folder in (self._folder(*_as_partition_tuple(p)) for p in partitions)
        }
        self._save(rows, "overwrite", partitionOverwriteMode="dynamic")
        for folder, old_file in old_files.items():
            # File names are unique per write, so a remaining old file means the partition was not overwritten.
            if old_file is not None and old_file == self._first_file(folder):
                self._writer(self.rows_of([]).drop(*self.partition_by)).save(
                    folder, mode="overwrite"
                )

    def _written_ahead(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save `rows` to a write-ahead table and read them back. Retries reuse the batch's first complete write."""
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        wal_table = StoredTable(
            self.spark, f"{self.path}_last_batch", schema, ["batch_id"]
        )
        if not (
            wal_table.has_partition(batch_id)
            and files.exists(self.spark, f"{wal_table.path}/_SUCCESS")
        ):
            wal_table.replace(rows.withColumn("batch_id", F.lit(batch_id)))
        return wal_table.read()

    def _folder(self, *values: object) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{column}={value}"
                    for column, value in zip(self.partition_by, values)
                ),
            ]
        )

    def _first_file(self, folder: str) -> str | None:
        return next(files.glob_paths(self.spark, f"{folder}/part-*"), None)

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        enable_concurrent_writers(rows.sparkSession)
        writer = self._writer(rows.select(*self.schema.names))
        writer.save(
            self.path, mode=mode, partitionBy=list(self.partition_by), **options
        )

    def _scan(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.schema(self.schema).parquet(*folders)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet").options(**files.COMPACT_PARQUET_OPTIONS)


def _as_partition_tuple(partition: object) -> tuple:
    return partition if isinstance(partition, tuple) else (partition,)


def storage_root(spark: SparkSession, root: str | None) -> str:
    """Return a job's output directory. Defaults to a scratch directory that lasts only as long as the application."""
    return files.create_scratch_dir(spark) if root is None else str(root)


def store_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at `path` with `rows`, and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()

"""Streaming jobs for exactly-once ingestion of archives, deliveries and export lines."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.files import materialize, materialize_with_metrics
from costloom.functions.cells import (
    count_and_cost_aggs,
    has_record_id,
    is_charge,
    parse_amount,
    sum_or_zero,
)
from costloom.functions.times import epoch_seconds
from costloom.layout import EXPORT_COLUMNS, RAW_COLUMNS, build_bill_schema
from costloom.operators.lookup import Lookup
from costloom.operators.normalize import (
    build_raw_bill,
    current_deliveries,
    add_delivery_metadata,
    normalize,
)
from costloom.plans.store import BillStore
from costloom.settings import broadcast_limit
from costloom.sources import archives
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import INPUT_TABLES
from costloom.sources.stored import StoredTable
from costloom.streaming.feed import StreamJob, replay

# Approximate memory used per 64-bit hash in a broadcast table.
_HASH_BYTES = 64


class ArchiveIngest(StreamJob):
    """Appends charges from zipped exports to a raw table, and unreadable records to a quarantine table.

    The input stream has the columns `archive_id`, `path` and `content`. Both tables are partitioned by
    batch ID, so a retried batch overwrites its earlier output.
    """

    @cached_property
    def raw(self) -> StoredTable:
        columns = (*archives.RECORD_KEY, *RAW_COLUMNS, "source_month", "batch_id")
        return self._table(
            "archive_raw", build_bill_schema(columns), "source_month", "batch_id"
        )

    @cached_property
    def quarantine(self) -> StoredTable:
        columns = (*archives.RECORD_KEY, "problem", "detail", "batch_id")
        return self._table(
            "archive_stream_quarantine", build_bill_schema(columns), "batch_id"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(stream_df).foreachBatch(self.apply)

    def apply(self, archives_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(
            archives.archive_records(archives_df), f"{self.root}/archive_batch"
        )
        records_df = records_df.withColumn("batch_id", F.lit(batch_id))
        self.raw.replace_partitions(normalize(archives.sound_records(records_df)))
        self.quarantine.replace_partitions(
            archives.damaged_records(records_df).withColumn("batch_id", F.lit(batch_id))
        )

    def result(self) -> DataFrame:
        line_count, cost = count_and_cost_aggs()
        grouped = self.raw.read().groupBy("source_month", "payer_account_id")
        return grouped.agg(
            F.count_distinct("archive_id").alias("archive_count"),
            line_count,
            F.count_if(F.isnull("tag_project")).alias("untagged_lines"),
            cost,
        )


class DeliveryUpsert(StreamJob):
    """Updates the store's raw bill to each month's latest delivery, from a stream of delivery notifications.

    A delivery is marked as applied only after its month's partition is overwritten, so a batch that fails
    between the two steps overwrites the partition again on retry.
    """

    @cached_property
    def raw(self) -> StoredTable:
        return BillStore(self.inputs.spark, self.root).raw

    @cached_property
    def applied(self) -> StoredTable:
        schema = "delivery_id bigint, created_at timestamp_ntz, has_project_column boolean, source_month string"
        return self._table("applied_deliveries", schema, "source_month")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(
            add_delivery_metadata(stream_df).select(*self.applied.schema.names),
            self.apply,
        )

    def apply(self, notifications_df: DataFrame, batch_id: int) -> None:
        applied_df = self.applied.read()
        new_deliveries = sorted(
            set(current_deliveries(applied_df.unionByName(notifications_df)))
            - set(current_deliveries(applied_df))
        )
        if new_deliveries:
            lines_df = build_raw_bill(
                self.inputs.table("billing_export"), new_deliveries
            )
            store = BillStore(self.inputs.spark, self.root)
            self.raw.replace_partitions(
                lines_df, [delivery.source_month for delivery in new_deliveries]
            )
            accepted_df = notifications_df.where(
                F.col("delivery_id").isin(
                    [delivery.delivery_id for delivery in new_deliveries]
                )
            )
            store.deliveries.replace_partitions(accepted_df)
            self.applied.replace_partitions(accepted_df)

    def result(self) -> DataFrame:
        grouped = self.raw.read().groupBy(
            "source_month", "linked_account_id", "product_name", "delivery_id"
        )
        return grouped.agg(*count_and_cost_aggs())


class ChargeDeduplication(StreamJob):
    """Deduplicates streamed charges, marking each as kept or dropped regardless of how late a duplicate arrives.

    Deduplication keys never expire, so streaming state would grow without bound. The table of kept charges holds
    the state instead: each batch reads the fingerprints for its own deliveries from it. Fingerprints do not compress,
    so their 64-bit hashes are counted first, and full fingerprints are compared only where a hash repeats. Both
    counts are partially aggregated before the shuffle, so heavily duplicated lines do not cause skew.
    """

    @cached_property
    def charges(self) -> StoredTable:
        schema = f"{INPUT_TABLES['billing_export']}, fingerprint binary, verdict string, batch_id bigint"
        return self._table("charges", schema, "verdict", "delivery_id", "batch_id")

    def kept(self) -> DataFrame:
        return self.charges.read(["kept"])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(stream_df.where(is_charge())).foreachBatch(self.apply)

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        row_json = F.to_json(
            F.array(F.col("delivery_id").cast("string"), *EXPORT_COLUMNS)
        )
        lines_df = lines_df.withColumns(
            {
                "fingerprint": F.when(has_record_id(), F.unhex(F.sha2(row_json, 256))),
                "batch_id": F.lit(batch_id),
            }
        )
        fingerprints_df, delivery_id_range, fingerprint_count = (
            materialize_with_metrics(
                lines_df.select("fingerprint", "line_id", "delivery_id", "batch_id"),
                F.array(F.min("delivery_id"), F.max("delivery_id")),
                F.count("fingerprint"),
                path=f"{self.root}/last_batch/fingerprints",
            )
        )
        is_earlier_batch = F.col("batch_id") < batch_id
        existing_df = self.kept().where(
            is_earlier_batch & F.col("delivery_id").between(*delivery_id_range)
        )
        duplicates_df = (
            self._suspects(
                fingerprints_df,
                fingerprint_count,
                existing_df.select(fingerprints_df.columns),
                batch_id,
            )
            .groupBy("fingerprint")
            .agg(
                F.count("fingerprint").alias("line_count"),
                F.coalesce(
                    F.min(F.when(is_earlier_batch, F.col("line_id"))), F.min("line_id")
                ).alias("kept_line_id"),
            )
            .where(F.col("line_count") > 1)
        )
        duplicate_lookup = Lookup(
            duplicates_df,
            ["fingerprint"],
            path=f"{self.root}/last_batch/repeats",
            wide_rows=True,
        )
        verdict = F.when(
            F.col("kept_line_id") != F.col("line_id"), "dropped"
        ).otherwise("kept")
        self.charges.replace_partitions(
            duplicate_lookup.attach(lines_df).withColumn("verdict", verdict)
        )

    def _suspects(
        self,
        new_df: DataFrame,
        fingerprint_count: int,
        existing_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Return candidate duplicates: new and existing rows whose fingerprint hash repeats and occurs in this batch."""
        new_df, existing_df = (
            df.dropna(subset="fingerprint").withColumn(
                "hash", F.xxhash64("fingerprint")
            )
            for df in (new_df, existing_df)
        )
        if fingerprint_count * _HASH_BYTES <= broadcast_limit(self.inputs.spark):
            existing_df = existing_df.join(
                F.broadcast(new_df.select("hash")), "hash", "left_semi"
            )
        combined_df = new_df.unionByName(existing_df)
        is_candidate = (F.count("*") > 1) & F.bool_or(F.col("batch_id") == batch_id)
        hashes_df = (
            combined_df.groupBy("hash")
            .agg(is_candidate.alias("recurs"))
            .where("recurs")
        )
        return (
            Lookup(hashes_df, ["hash"], path=f"{self.root}/last_batch/suspects")
            .attach(combined_df)
            .where("recurs")
        )

    def result(self) -> DataFrame:
        conditions = {
            verdict: F.col("verdict") == verdict for verdict in ("kept", "dropped")
        }
        charges_df = self.charges.read().withColumn(
            "cost", parse_amount(F.col("unblended_cost"))
        )
        return charges_df.groupBy("delivery_id", "linked_account_id").agg(
            *[
                F.count_if(condition).alias(f"{verdict}_lines")
                for verdict, condition in conditions.items()
            ],
            *[
                sum_or_zero(F.when(condition, F.col("cost"))).alias(f"{verdict}_cost")
                for verdict, condition in conditions.items()
            ],
        )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the zipped exports as a stream, and return the raw table's totals per month and payer."""
    inputs = Inputs(spark, data_dir)
    archives_df = archives.archives_in_table(inputs.table("export_archives"))
    return replay(ArchiveIngest(inputs), archives_df, F.col("archive_id"))


def stream_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries in arrival order, and return the raw bill's totals per month, account and product."""
    inputs = Inputs(spark, data_dir)
    return replay(
        DeliveryUpsert(inputs),
        inputs.table("export_deliveries"),
        epoch_seconds(F.col("arrived_at")),
    )


def stream_dedup_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate all delivered lines, and return the kept and dropped cost per delivery and account."""
    inputs = Inputs(spark, data_dir)
    return replay(ChargeDeduplication(inputs), inputs.export, F.col("line_id"))

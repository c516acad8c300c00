"""Streaming jobs that track tags, run sessions and monitoring charges per resource."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from costloom.functions.cells import (
    count_and_cost_aggs,
    merged_count_and_cost_aggs,
    sum_or_zero,
)
from costloom.functions.times import epoch_hours
from costloom.functions.usage import (
    is_box_usage,
    is_instance_hour,
    monitored_instance_id,
)
from costloom.operators.lookup import Lookup
from costloom.sources.inputs import Inputs
from costloom.sources.stored import StoredTable
from costloom.streaming.feed import StreamJob, replay_export


class ResourceRegistry(StreamJob):
    """Maintains one row per billed resource, with its latest project tag, from a stream of export lines.

    Each batch writes only the changed rows, and reads select the latest version of each resource. Periodically a
    batch writes a full snapshot instead. Batches older than a snapshot are never read again and may be expired.
    """

    batches_per_snapshot = 50

    @cached_property
    def register(self) -> StoredTable:
        schema = """
            resource_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, latest_project string,
            line_count bigint, untagged_cost decimal(30,10), batch_id bigint"""
        return self._table("resource_register", schema, "batch_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        is_tagged = F.isnotnull("tag_project")
        resources_df = (
            self.inputs.raw_bill(export=stream_df)
            .where(F.isnotnull("resource_id"))
            .groupBy("resource_id")
            .agg(
                F.min("usage_start").alias("first_seen"),
                F.max("usage_start").alias("last_seen"),
                F.max_by(
                    "tag_project", F.when(is_tagged, F.struct("usage_start", "line_id"))
                ).alias("latest_project"),
                F.count("*").alias("line_count"),
                sum_or_zero(F.when(~is_tagged, F.col("unblended_cost"))).alias(
                    "untagged_cost"
                ),
            )
        )
        return self._each_batch(resources_df, self.apply, "update")

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        output_df = updates_df.withColumn("batch_id", F.lit(batch_id))
        if batch_id % self.batches_per_snapshot == 0:
            history_df = self.register.read(
                range(batch_id - self.batches_per_snapshot, batch_id)
            )
            output_df = self._latest(history_df.unionByName(output_df)).withColumn(
                "batch_id", F.lit(batch_id)
            )
        self.register.replace_partitions(output_df)

    def result(self) -> DataFrame:
        last_batch = max(map(int, self.register.partitions()), default=0)
        return self._latest(
            self.register.read(
                range(
                    last_batch - last_batch % self.batches_per_snapshot, last_batch + 1
                )
            )
        )

    @staticmethod
    def _latest(versions_df: DataFrame) -> DataFrame:
        row_struct = F.struct(*versions_df.drop("resource_id", "batch_id").columns)
        latest_df = versions_df.groupBy("resource_id").agg(
            F.max_by(row_struct, "batch_id").alias("row")
        )
        return latest_df.select("resource_id", "row.*")


class InstanceSessions(StreamJob):
    """Sessionizes a stream of export lines into continuous run sessions per instance.

    Spark's session windows require a watermark, which would drop late lines. Instead, each batch is aggregated
    to one row per instance and hour, then combined with the overlapping or adjacent stored sessions. The resulting
    changes are persisted before the merge, so a retried batch merges the same changes again and does not
    double-count its lines.

    Sessions are partitioned by their current end week. A batch can therefore prune the weeks before its own
    lines, and extending a long-running session rewrites only recent partitions.
    """

    # Maximum gap between the start times of consecutive lines in a session. Must be at least one hour.
    gap_minutes = 90

    _COLUMNS = """
        resource_id string, first_start timestamp_ntz, last_start timestamp_ntz, line_count bigint,
        unblended_cost decimal(30,10), end_week bigint"""

    @cached_property
    def sessions(self) -> StoredTable:
        return self._table("instance_sessions", self._COLUMNS, "end_week")

    @cached_property
    def changes(self) -> StoredTable:
        schema = f"{self._COLUMNS}, is_replaced boolean, batch_id bigint"
        return self._table("instance_session_changes", schema, "batch_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lines_df = self.inputs.raw_bill(export=stream_df).where(is_instance_hour())
        valid_df = lines_df.dropna(subset=["resource_id", "usage_start"])
        return self._each_batch(
            valid_df.select("resource_id", "usage_start", "unblended_cost"), self.apply
        )

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        if not self.changes.has_partition(batch_id):
            self.changes.replace_partitions(
                self._changes_from(lines_df).withColumn("batch_id", F.lit(batch_id))
            )
        changes_df = self.changes.read([batch_id])
        self.sessions.merge(
            changes_df,
            ["resource_id", "first_start"],
            batch_id,
            is_delete=F.col("is_replaced"),
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop("end_week")

    def _changes_from(self, lines_df: DataFrame) -> DataFrame:
        """Return upserts for the sessions that `lines_df` starts or extends, and deletes for those they replace."""
        first_start = F.col("first_start")
        last_start = F.col("last_start")
        gap = F.make_dt_interval(mins=F.lit(self.gap_minutes))
        hourly_df = lines_df.groupBy(
            "resource_id", epoch_hours(F.col("usage_start")).alias("hour")
        ).agg(
            F.min("usage_start").alias("first_start"),
            F.max("usage_start").alias("last_start"),
            *count_and_cost_aggs(),
        )
        bounds_df = lines_df.groupBy(F.col("resource_id").alias("instance")).agg(
            (F.min("usage_start") - gap).alias("earliest"),
            (F.max("usage_start") + gap).alias("latest"),
        )
        join_condition = [
            F.col("resource_id") == F.col("instance"),
            last_start >= F.col("earliest"),
            first_start <= F.col("latest"),
        ]
        overlapping_df = self._stored_near(bounds_df).join(
            bounds_df, join_condition, "left_semi"
        )
        overlapping_df = overlapping_df.withColumn(
            "stored_as", F.struct(first_start, "end_week")
        )
        session_key = F.struct(
            F.col("session_start").alias("first_start"),
            _week_number(last_start).alias("end_week"),
        )

        window = Window.partitionBy("resource_id").orderBy(first_start)
        previous_end = F.max(last_start).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions_df = (
            hourly_df.unionByName(overlapping_df, allowMissingColumns=True)
            .withColumn(
                "opens_at",
                F.when(
                    ~(first_start <= previous_end + gap).eqNullSafe(True), first_start
                ),
            )
            .withColumn("session_start", F.max("opens_at").over(window))
            .groupBy("resource_id", "session_start")
            .agg(
                F.max(last_start).alias("last_start"),
                *merged_count_and_cost_aggs(),
                F.collect_list("stored_as").alias("replaced"),
                F.bool_or(F.isnull("stored_as")).alias("has_new_lines"),
            )
            .where("has_new_lines")
            .withColumn(
                "place", F.explode(F.array_union(F.array(session_key), "replaced"))
            )
        )
        return sessions_df.select(
            "*", "place.*", (F.col("place") != session_key).alias("is_replaced")
        )

    def _stored_near(self, bounds_df: DataFrame) -> DataFrame:
        """Read the stored sessions that overlap the range from the minimum `earliest` to the maximum `latest`."""
        range_aggs = F.min("earliest").cast("string"), F.max("latest").cast("string")
        *timestamps, first_week = bounds_df.agg(
            *range_aggs, _week_number(F.min("earliest"))
        ).first()
        earliest, latest = (
            F.lit(timestamp).cast("timestamp_ntz") for timestamp in timestamps
        )
        weeks = [
            week
            for week in self.sessions.partitions()
            if first_week is not None and int(week) >= first_week
        ]
        return self.sessions.read(weeks).where(
            (F.col("last_start") >= earliest) & (F.col("first_start") <= latest)
        )


def _week_number(timestamp: Column) -> Column:
    return F.floor(epoch_hours(timestamp) / (7 * 24))


class MonitoringMatch(StreamJob):
    """Joins monitoring charges to the monitored instance hours, regardless of arrival order.

    Lines can arrive arbitrarily late, so both join sides are stored in a table partitioned by week rather than in
    streaming state. Each batch reads only the weeks around its own lines, and joins on instance and time slot.
    """

    # A monitoring line matches the instance lines that start up to this many hours before it.
    lookback_hours = 2

    @cached_property
    def sides(self) -> StoredTable:
        """Both join sides. Instance lines are keyed by their time slot, monitoring lines by both slots they can match."""
        schema = """
            is_monitoring boolean, line_id bigint, parent_id string, usage_start timestamp_ntz, tag_project string,
            slot bigint, week bigint, batch_id bigint"""
        return self._table("monitoring_sides", schema, "week", "batch_id")

    @cached_property
    def matches(self) -> StoredTable:
        """All matched pairs, plus an unmatched placeholder row for every monitoring line."""
        schema = "monitoring_line_id bigint, instance_line_id bigint, parent_id string, instance_project string"
        return self._table(
            "monitoring_matches", f"{schema}, batch_id bigint", "batch_id"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        monitored_id = monitored_instance_id()
        instance_id = F.when(is_box_usage(), F.col("resource_id"))
        join_side = F.explode(
            F.create_map(F.lit(True), monitored_id, F.lit(False), instance_id)
        ).alias("is_monitoring", "parent_id")
        lines_df = self.inputs.raw_bill(export=stream_df).select(
            join_side, "line_id", "usage_start", "tag_project"
        )
        return self._each_batch(lines_df.where(F.isnotnull("parent_id")), self.apply)

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        is_monitoring = F.col("is_monitoring")
        batch_id_col = F.col("batch_id")
        lines_df = lines_df.withColumn("batch_id", F.lit(batch_id))
        slot = F.floor(epoch_hours(F.col("usage_start")) / self.lookback_hours)
        new_df = lines_df.withColumn(
            "slot", F.explode(F.sequence(slot - is_monitoring.cast("long"), slot))
        )
        new_df = new_df.withColumn(
            "week", F.floor(F.col("slot") * self.lookback_hours / (7 * 24))
        )
        self.sides.replace_partitions(new_df.hint("rebalance", "week"))

        # Emit each pair once: from the line that arrives later, or from the monitoring line if both are in this batch.
        line_struct = F.struct("is_monitoring", "line_id", "usage_start", "tag_project")
        incoming = new_df.select(
            "parent_id",
            "slot",
            (~is_monitoring).alias("is_monitoring"),
            line_struct.alias("new"),
        )
        incoming = Lookup(
            incoming,
            ["parent_id", "slot", "is_monitoring"],
            path=f"{self.root}/last_batch/arrivals",
        )
        stored_df = self.sides.read(self.sides.partitions_of(new_df)).where(
            (batch_id_col < batch_id) | ~is_monitoring
        )
        candidates_df = incoming.attach(stored_df).select(
            "parent_id",
            F.when(is_monitoring, line_struct)
            .otherwise(F.col("new"))
            .alias("monitoring"),
            F.when(is_monitoring, F.col("new"))
            .otherwise(line_struct)
            .alias("instance"),
        )
        monitoring_start = F.col("monitoring.usage_start")
        lookback_start = F.timestamp_add(
            "HOUR", F.lit(-self.lookback_hours), monitoring_start
        )
        matched_df = candidates_df.where(
            F.col("instance.usage_start").between(lookback_start, monitoring_start)
        )
        pairs_df = matched_df.select(
            "monitoring.line_id",
            "instance.line_id",
            "parent_id",
            "instance.tag_project",
        )
        placeholders_df = lines_df.where(is_monitoring).select(
            "line_id", F.lit(None), "parent_id", F.lit(None)
        )
        output_df = pairs_df.union(placeholders_df).toDF(
            *self.matches.schema.names[:-1]
        )
        self.matches.replace_partitions(
            output_df.withColumn("batch_id", F.lit(batch_id))
        )

    def result(self) -> DataFrame:
        stored_df = self.matches.read().drop("batch_id")
        is_matched = F.isnotnull("instance_line_id")
        pairs_df = stored_df.where(is_matched)
        return pairs_df.unionByName(
            stored_df.where(~is_matched).join(
                pairs_df, "monitoring_line_id", "left_anti"
            )
        )


def stream_resource_tag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current bills, and return every resource with its latest project tag and its untagged cost."""
    columns = ["usage_start", "unblended_cost", "resource_id", "tag_project"]
    return replay_export(ResourceRegistry(Inputs(spark, data_dir)), columns)


def stream_instance_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current bills, and return every instance's continuous run sessions with their cost."""
    columns = [
        "product_name",
        "usage_type",
        "usage_start",
        "unblended_cost",
        "resource_id",
    ]
    return replay_export(InstanceSessions(Inputs(spark, data_dir)), columns)


def stream_monitoring_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the current bills, and return each monitoring line with its matching instance hours, if any."""
    columns = [
        "product_name",
        "usage_type",
        "usage_start",
        "resource_id",
        "tag_project",
    ]
    return replay_export(MonitoringMatch(Inputs(spark, data_dir)), columns)

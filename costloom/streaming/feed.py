"""Base class for streaming jobs, and helpers to replay a stored table through a job."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from costloom import files
from costloom.session import enable_concurrent_writers
from costloom.sources.inputs import Inputs
from costloom.sources.stored import StoredTable, storage_root

_MIN_ROWS_PER_FILE = 10_000


class StreamJob(ABC):
    """Keeps tables under `root` up to date from a stream: `job.writer(stream_df).trigger(...).start()`.

    The checkpoint is stored under the same root, so a restarted job resumes from it. Spark retries the
    last micro-batch after a failure, so every job applies batches idempotently. Billing lines can arrive
    months late and must all be counted, so no job uses a watermark. Jobs that read export lines use a
    snapshot of the current deliveries and lookup tables as of job creation.
    """

    def __init__(self, inputs: Inputs, root: str | None = None):
        self.inputs = inputs
        self.root = storage_root(inputs.spark, root)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that consumes `stream_df`, without starting it."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""

    def _table(
        self, name: str, schema: StructType | str, *partition_by: str
    ) -> StoredTable:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return StoredTable(
            self.inputs.spark, f"{self.root}/{name}", schema, partition_by
        )

    def _checkpointed(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoints/{type(self).__name__}"
        )

    def _each_batch(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Call `process_batch` on each micro-batch, caching the batch during the call so it can be reused."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                process_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return (
            self._checkpointed(stream_df)
            .outputMode(output_mode)
            .foreachBatch(process_cached_batch)
        )


def replay(
    job: StreamJob, df: DataFrame, order_col: Column, batches: int = 3
) -> DataFrame:
    """Replay `df` through a new `job` in roughly equal micro-batches, ascending by the numeric `order_col`.

    The query is restarted after the first batch, so a replay also exercises checkpoint recovery.
    Returns the job's result.
    """
    spark = df.sparkSession
    staging_dir = f"{files.create_scratch_dir(spark)}/rows"
    landing_dir = files.create_scratch_dir(spark)
    percentiles = [i / batches for i in range(1, batches + 1)]
    row_count, boundaries = df.agg(
        F.count("*"), F.percentile_approx(order_col, percentiles, 100)
    ).first()
    batch_index = sum(
        [(order_col > boundary).cast("int") for boundary in (boundaries or [])[:-1]],
        F.lit(0),
    )
    # Aim for one file per core in each batch so that all cores can read it in parallel.
    rows_per_file = max(
        row_count // (batches * spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )
    enable_concurrent_writers(spark)
    writer = df.withColumn("batch", batch_index).write.partitionBy("batch")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir)

    stream_df = spark.readStream.schema(df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
    for batch_indices in ([0], range(1, batches)):
        query = job.writer(stream_df).start()
        try:
            for i in batch_indices:
                if files.exists(spark, f"{staging_dir}/batch={i}"):
                    files.move(spark, f"{staging_dir}/batch={i}", f"{landing_dir}/{i}")
                    query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def replay_export(job: StreamJob, columns: Sequence[str]) -> DataFrame:
    """Replay the whole billing export in file order, pruned to the `columns` that the job reads."""
    return replay(
        job,
        job.inputs.export.select("line_id", "delivery_id", "record_type", *columns),
        F.col("line_id"),
    )

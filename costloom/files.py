"""Utilities for Hadoop file systems and scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from costloom.settings import shuffle_partitions

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# For line-item tables. Small row groups limit buffer memory per open file and let Spark split a file across tasks.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths matching a glob pattern, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())


def read_head(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first `num_bytes` bytes of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def list_files(spark: SparkSession, root: str, subdir: str) -> DataFrame:
    """Recursively list files in `subdir` as `object_key` (relative to `root`), `size_bytes`, `uri` and `content`.

    A file is opened only if `content` is selected and its key passes the filters applied to the listing.
    """
    fs, path = _get_fs_and_path(spark, f"{root}/{subdir}")
    if not fs.exists(path):
        return spark.createDataFrame(
            [], "object_key string, size_bytes bigint, uri string, content binary"
        ).limit(0)
    files = spark.read.load(
        f"{root}/{subdir}", format="binaryFile", recursiveFileLookup=True
    )
    uri = F.col("_metadata.file_path")
    depth = fs.makeQualified(path).depth()
    relative_path = F.regexp_replace(uri, rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}", "")
    key = F.concat(
        F.lit(subdir), F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    )
    listing = files.select(
        key.alias("object_key"),
        F.col("length").alias("size_bytes"),
        uri.alias("uri"),
        "content",
    )
    # Limit the partition count: Spark otherwise starts a task for every few dozen files, however small they are.
    return listing.coalesce(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="costloom-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory under the shared directory. It is deleted when the application exits."""
    fs, scratch_dir = _get_fs_and_path(
        spark, f"{get_shared_dir(spark)}/costloom-{uuid.uuid4().hex}"
    )
    fs.mkdirs(scratch_dir)
    fs.deleteOnExit(scratch_dir)
    return fs.makeQualified(scratch_dir).toString()


def materialize(
    df: DataFrame, path: str | None = None, compact: bool = False
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner accurate
    size statistics. Streaming jobs can pass a `path` to overwrite the same location in every micro-batch.
    Setting `compact` reduces storage size at a small runtime cost.
    """
    writer = df.write.mode("overwrite") if path else df.write
    path = path or f"{create_scratch_dir(df.sparkSession)}/rows"
    writer.options(**(COMPACT_PARQUET_OPTIONS if compact else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, path: str | None = None
) -> tuple[Any, ...]:
    """Return the materialized DataFrame followed by the values of `metrics`, aggregated in the same pass."""
    observation = Observation()
    named_metrics = {f"measure_{i}": expr for i, expr in enumerate(metrics)}
    table = materialize(
        df.observe(
            observation, *[expr.alias(name) for name, expr in named_metrics.items()]
        ),
        path,
    )
    metric_values = observation.get
    return table, *[metric_values[name] for name in named_metrics]

"""Read large multiline CSV files in parallel while preserving record order.

Spark reads such a file in a single task, because a task that starts mid-file cannot know whether it is inside
quotes. Here the file is split like plain text, and each task evaluates both initial quote states. A prefix scan
over one row per split then resolves each split's actual state and record offset.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.operators.lookup import Lookup
from costloom.sources import quoting

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(quoting)

_SPLIT_KEY = ("file_no", "split")
_LINE_SCHEMA = """
    file_no int, split bigint, line binary, line_no bigint,
    readings array<struct<before: bigint, continues: boolean, stays_open: boolean>>"""


def read_csv_records(
    spark: SparkSession, line_separators: Mapping[str, str]
) -> DataFrame:
    """Read one unparsed `record` per row, given a mapping from file path to line separator (LF or CR).

    `file_no` is the file's index in the mapping, and `record_no` is the zero-based record index, counting blank records.
    Only multiline records are shuffled. An unclosed quote at the end of a file raises an error.
    """
    scans = [
        spark.read.text(path, lineSep=line_sep).select(
            F.lit(file_no), "_metadata.file_block_start", "value"
        )
        for file_no, (path, line_sep) in enumerate(line_separators.items())
    ]
    raw_lines = (
        reduce(DataFrame.union, scans)
        .toDF(*_SPLIT_KEY, "line")
        .withColumn("line", F.col("line").cast("binary"))
    )
    lines = materialize(
        raw_lines.mapInArrow(quoting.add_line_positions, _LINE_SCHEMA), compact=True
    )

    resolved_lines = Lookup(
        _resolve_split_starts(lines, list(line_separators)), _SPLIT_KEY
    ).attach(lines, spread_by="line_no")
    parse_state = F.col("readings")[F.col("starts_inside")]
    resolved_lines = resolved_lines.withColumns(
        {
            "record_no": F.col("ahead") + parse_state["before"],
            "line": F.col("line").cast("string"),
        }
    )
    is_multiline = parse_state["continues"] | parse_state["stays_open"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "line_no", "line")))[
        "line"
    ]
    line_sep = F.lit(list(line_separators.values()))[F.col("file_no")]
    multiline_records = (
        resolved_lines.where(is_multiline)
        .groupBy("file_no", "record_no")
        .agg(F.call_function("concat_ws", line_sep, sorted_lines))
    )
    records = (
        resolved_lines.where(~is_multiline)
        .select("file_no", "record_no", "line")
        .union(multiline_records)
    )
    record = F.when(
        F.col("line").endswith("\r"), F.left("line", F.length("line") - 1)
    ).otherwise(F.col("line"))
    return records.select("file_no", "record_no", record.alias("record"))


def _resolve_split_starts(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Return each split's initial quote state (`starts_inside`, 0 or 1) and count of records ending before it (`ahead`)."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.max_by("readings", "line_no").alias("last")
    )
    file_window = Window.partitionBy("file_no").orderBy("split")
    end_if_outside, end_if_inside = (
        F.col("last")[start_state]["stays_open"].cast("int") for start_state in (0, 1)
    )
    # A split preserves the quote state, toggles it, or resets it to a value independent of its initial state.
    splits = splits.withColumn(
        "flips", F.count_if(end_if_outside > end_if_inside).over(file_window)
    )
    reset_offset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside - F.col("flips")),
        ignorenulls=True,
    ).over(file_window)
    splits = splits.withColumn(
        "ends_inside", ((F.col("flips") + F.zeroifnull(reset_offset)) % 2).cast("int")
    )
    splits = splits.withColumn(
        "starts_inside", F.lag("ends_inside", default=0).over(file_window)
    )

    n_records = (
        F.col("last")[F.col("starts_inside")]["before"] + 1 - F.col("ends_inside")
    )
    has_unclosed_quote = (F.col("ends_inside") == 1) & F.lead("split").over(
        file_window
    ).isNull()
    error = F.raise_error(
        F.concat(F.lit("A quote is never closed in "), F.lit(paths)[F.col("file_no")])
    )
    record_offset = F.when(has_unclosed_quote, error).otherwise(
        F.sum(n_records).over(file_window) - n_records
    )
    return splits.select(*_SPLIT_KEY, "starts_inside", record_offset.alias("ahead"))

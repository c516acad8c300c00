"""Read and write the provider's CSV dialect: UTF-8, a header row, quotes escaped by doubling, and multiline fields."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from costloom import files, settings
from costloom.layout import BILL_HEADERS, build_bill_schema
from costloom.sources.csv_records import read_csv_records
from costloom.sources.stored import StoredTable

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Multiline CSV is not splittable, so each part file is read by a single task.
_LINES_PER_PART = 200_000

_HEADER_BYTES = 1 << 16
_MAX_RECORDS_PER_FILE = 1 << 40

# Header aliases accepted in manually maintained lookup files, in addition to the column names.
_LOOKUP_COLUMNS = {
    "ResourceId": "resource_id",
    "Project": "project",
    "user:Project": "project",
    "ProjectGroup": "project_group",
    "CostDivision": "cost_division",
}


@dataclass(frozen=True)
class CsvTable(StoredTable):
    """A table stored as CSV files, with `headers` mapping column names to CSV headers.

    All values round-trip, except that empty strings are read back as null. A mismatched
    header or a malformed value raises an error.

    Set `is_bulky` for tables with one row per line item. As text these take over ten times their stored size, so
    large writes are gzipped. Reads handle both uncompressed and gzipped files.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    quote_all: bool = True
    is_bulky: bool = False

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        file_schema = StructType(
            [
                StructField(self.headers.get(f.name, f.name), f.dataType)
                for f in self.schema
            ]
        )
        # A fixed line separator keeps the parser from rewriting carriage returns inside fields.
        reader = reader.options(
            **_DIALECT,
            multiLine=True,
            lineSep="\n",
            enforceSchema=False,
            mode="FAILFAST",
        )
        df = reader.csv(paths, schema=file_schema)
        return df.select(*file_schema.names).toDF(*self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Casting to string preserves microseconds and avoids scientific notation for decimals; the CSV writer does neither.
        cast_exprs = [
            f"try_cast(`{name}` AS string) AS `{self.headers.get(name, name)}`"
            for name in df.columns
        ]
        writer = (
            df.selectExpr(*cast_exprs)
            .write.format("csv")
            .options(**_DIALECT, lineSep="\n", quoteAll=self.quote_all)
        )
        if not self.is_bulky:
            return writer
        writer = writer.option("maxRecordsPerFile", _LINES_PER_PART)
        return (
            writer.options(**_GZIP)
            if df.count() > settings.plain_csv_lines(self.spark)
            else writer
        )


def bill_csv_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    quote_all: bool = True,
    is_bulky: bool = False,
) -> CsvTable:
    """Return a CSV table of the given bill columns with the provider's headers. Partition values are in the paths."""
    schema = build_bill_schema([*columns, *partition_by])
    return CsvTable(
        spark, path, schema, partition_by, BILL_HEADERS, quote_all, is_bulky
    )


def write_report(df: DataFrame, path: str, per: Sequence[str] = ()) -> None:
    """Overwrite the fully quoted CSV report at `path`, partitioned by the `per` columns."""
    CsvTable(df.sparkSession, path, df.schema, per).replace(df.hint("rebalance", *per))


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    column_mapping: Mapping[str, str],
    strict: bool,
) -> DataFrame:
    """Read CSV files as string columns, with `file_no` and `record_no` giving the original record order.

    Columns are matched by header and renamed using `column_mapping`. Empty fields and columns missing from a file
    are null. Blank lines are skipped. With `strict`, a record with the wrong number of fields raises an error.
    """
    line_separators = {}
    files_by_layout = defaultdict(list)
    for file_no, path in enumerate(paths):
        head = files.read_head(spark, path, _HEADER_BYTES).decode(
            "utf-8-sig", "replace"
        )
        first_break = re.search(r"\r\n|\r|\n", head)
        line_separators[path] = first_break[0][-1] if first_break else "\n"
        non_empty_rows = (
            (index, tuple(fields))
            for index, fields in enumerate(csv.reader(io.StringIO(head, newline="")))
            if fields
        )
        files_by_layout[next(non_empty_rows, (0, ("",)))].append(file_no)
    records = read_csv_records(spark, line_separators)
    options = {**_DIALECT, "mode": "FAILFAST" if strict else "PERMISSIVE"}

    def parse_records(header_no: int, header: Sequence[str]) -> DataFrame:
        data_records = records.where(
            F.col("file_no").isin(files_by_layout[header_no, header])
            & (F.col("record_no") > header_no)
        )
        parsed_fields = F.from_csv(
            "record",
            ", ".join(f"c{index} string" for index in range(len(header))),
            options,
        )
        column_indices = {
            column_mapping.get(name, name): header.index(name)
            for name in header
            if name in {*column_mapping, *column_mapping.values()}
        }
        select_exprs = [
            f"nullif(cells.c{index}, '') AS {name}"
            for name, index in column_indices.items()
        ]
        return (
            data_records.where(F.col("record") != "")
            .withColumn("cells", parsed_fields)
            .selectExpr("file_no", "record_no", *select_exprs)
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [parse_records(*layout) for layout in files_by_layout],
    )


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained lookup file or directory as untrimmed strings, with the row order in `entry_no`."""
    df = read_csv_files(
        spark,
        list(files.glob_paths(spark, f"{path}/*.csv")) or [path],
        _LOOKUP_COLUMNS,
        strict=False,
    )
    entry_no = F.col("file_no") * _MAX_RECORDS_PER_FILE + F.col("record_no")
    return df.withColumn("entry_no", entry_no).drop("file_no", "record_no")


def read_bill_files(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from externally generated bills, cast them to the bill schema, and add `file_no` and `line_id`.

    Columns missing from a file are null. A malformed record or value raises an error.
    """
    raw_df = read_csv_files(
        spark,
        paths,
        {header: name for name, header in BILL_HEADERS.items()},
        strict=True,
    )
    cast_exprs = [
        f"cast({column.name if column.name in raw_df.columns else 'null'} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in build_bill_schema(columns)
    ]
    return raw_df.selectExpr("file_no", "record_no AS line_id", *cast_exprs)

"""Ingestion jobs: extract zipped exports and validate delivered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics, create_scratch_dir
from costloom.functions.cells import normalize_nulls, parse_amount
from costloom.layout import EXPORT_COLUMNS, LINE_ITEM, RAW_COLUMNS
from costloom.operators.allocation import compute_uplift_factors
from costloom.operators.lookup import Lookup
from costloom.operators.normalize import normalize, project_or_default
from costloom.operators.validation import find_invalid_lines
from costloom.session import run_concurrently
from costloom.settings import default_project
from costloom.sources import archives
from costloom.sources.csv_files import bill_csv_table
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table


def ingest_zip_folder(spark: SparkSession, zip_folder: str, root: str) -> DataFrame:
    """Convert the zipped exports under a folder into monthly raw bill CSVs and return their lines.

    Unreadable input is written to `archive_quarantine` with the reason. Each archive is extracted only once.
    """
    records = materialize(
        archives.archive_records(archives.read_zip_folder(spark, zip_folder))
    )
    lines = normalize(archives.sound_records(records))
    raw_csv_table = bill_csv_table(
        spark, f"{root}/archive_raw_csv", RAW_COLUMNS, ["source_month"]
    )
    run_concurrently(
        spark,
        lambda: store_table(
            archives.damaged_records(records), f"{root}/archive_quarantine"
        ),
        lambda: raw_csv_table.replace_partitions(lines),
    )
    return lines.select(*archives.RECORD_KEY, "source_month", *RAW_COLUMNS)


def ingest_zipped_exports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    zip_folder: str | None = None,
) -> DataFrame:
    """Ingest zipped exports as raw bills, handling schema drift and quarantining unreadable input.

    If `zip_folder` is omitted, the archives in the `export_archives` table are first written to a scratch directory.
    """
    inputs = Inputs(spark, data_dir)
    if zip_folder is None:
        zip_folder = create_scratch_dir(spark)
        archives.write_zip_folder(
            archives.archives_in_table(inputs.table("export_archives")), zip_folder
        )
    return ingest_zip_folder(spark, zip_folder, storage_root(spark, root))


def with_null_rates(line_items: DataFrame) -> DataFrame:
    """Add `null_rate` to each line item: the uplift factor that would allocate its file's untagged cost.

    Tags are used as is, without trimming or repair.
    """
    project = project_or_default(
        normalize_nulls(F.col("tag_project")), default_project(line_items.sparkSession)
    )
    line_items = line_items.withColumns(
        {"tag_project": project, "cost": parse_amount(F.col("unblended_cost"))}
    )
    file_key = ("archive_id", "member_name")
    rate_lookup = Lookup(
        compute_uplift_factors(line_items, "cost", per=file_key).withColumnRenamed(
            "uplift", "null_rate"
        ),
        file_key,
    )
    return rate_lookup.attach(line_items, spread_by="record_no")


def legacy_uplift_extract(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the legacy single-pass extract: the line items of all zipped exports, each with its file's `null_rate`.

    Writes the values as delivered to four CSV outputs: a folder per month, the full history, the latest
    month as the current bill, and that bill's first row as a header sample.
    """
    inputs, root = Inputs(spark, data_dir), storage_root(spark, root)
    records = archives.archive_records(
        archives.archives_in_table(inputs.table("export_archives"))
    )
    line_items = archives.sound_records(records).where(
        F.col("record_type") == LINE_ITEM
    )
    line_items, latest_month = materialize_with_metrics(
        line_items, F.max("source_month")
    )
    extract = with_null_rates(line_items)
    extract = extract.withColumn(
        "is_current", F.col("source_month") == F.lit(latest_month)
    )
    current_bill = extract.where("is_current")

    def write_csv(name: str, df: DataFrame, *partition_by: str) -> None:
        columns = (*EXPORT_COLUMNS, "null_rate")
        bill_csv_table(
            spark, f"{root}/extract/{name}", columns, partition_by, quote_all=False
        ).replace(df)

    run_concurrently(
        spark,
        lambda: write_csv("monthly", extract, "source_month"),
        lambda: write_csv("history", extract),
        lambda: write_csv("current", current_bill),
        lambda: write_csv(
            "header_sample", current_bill.orderBy(*archives.RECORD_KEY).limit(1)
        ),
    )
    cost = F.col("cost").alias("unblended_cost")
    return extract.select(
        *archives.RECORD_KEY,
        "source_month",
        "tag_project",
        cost,
        "null_rate",
        "is_current",
    )


def validate_export_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate every delivered line, quarantine invalid lines unchanged, and count failures per delivery.

    Returns one row per invalid line and failed check.
    """
    inputs = Inputs(spark, data_dir)
    root = storage_root(spark, root)
    quarantined_lines = store_table(
        find_invalid_lines(inputs.export, inputs.deliveries), f"{root}/line_quarantine"
    )
    failures = quarantined_lines.select(
        "line_id", F.explode("problems").alias("problem"), "delivery_id"
    )
    failure_counts = failures.groupBy("delivery_id", "problem").agg(
        F.count("*").alias("line_count")
    )
    store_table(failure_counts, f"{root}/line_problem_counts")
    return failures

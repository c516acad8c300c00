"""Read and write fleet listings as JSON documents: `<base_dir>/listing=<kind>/account_id=<account>/<page>`.

Each document is one page of a listing, `{"items": [...]}`, and may span multiple lines.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from costloom import files
from costloom.operators.lookup import Lookup
from costloom.sources.schemas import FLEET_LISTINGS

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "ignoreNullFields": "true",
}


def write_listing_documents(
    listings: Mapping[str, DataFrame], base_dir: str, page_size: int = 1000
) -> None:
    """Write listings in pages of about `page_size` distinct rows to avoid skew from large accounts."""
    items = reduce(
        DataFrame.unionByName,
        [_as_json(kind, listing) for kind, listing in listings.items()],
    )
    partition_cols = ["listing", "account_id"]
    page_counts = Lookup(
        items.groupBy(*partition_cols).agg(
            F.ceil(F.count("*") / page_size).alias("pages")
        ),
        partition_cols,
    )
    pages = (
        page_counts.attach(items, spread_by="item")
        .groupBy(*partition_cols, F.pmod(F.xxhash64("item"), "pages"))
        .agg(F.array_join(F.sort_array(F.collect_set("item")), ",\n  ").alias("items"))
    )
    documents = pages.select(
        *partition_cols,
        F.concat(F.lit('{"items": [\n  '), "items", F.lit("\n]}")).alias("document"),
    )
    documents.write.partitionBy(*partition_cols).option("maxRecordsPerFile", 1).text(
        base_dir
    )


def read_listing_documents(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Read and deduplicate the rows of one kind of listing across all accounts."""
    schema = StructType.fromDDL(FLEET_LISTINGS[kind])
    path = f"{base_dir}/listing={kind}"
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    item_schema = StructType([field for field in schema if field.name != "account_id"])
    # Declare the partition column as a string to preserve leading zeros in account IDs.
    document_schema = (
        StructType().add("items", ArrayType(item_schema)).add("account_id", "string")
    )
    pages = spark.read.options(**_JSON_OPTIONS, multiLine=True, mode="FAILFAST").json(
        path, schema=document_schema
    )
    items = pages.select(
        F.coalesce("account_id", F.lit("")).alias("account_id"),
        F.inline(F.array_compact("items")),
    )
    return items.select(*schema.names).distinct()


def _as_json(kind: str, listing: DataFrame) -> DataFrame:
    item = F.struct(*listing.drop("account_id").columns)
    return listing.select(
        F.lit(kind).alias("listing"),
        "account_id",
        F.to_json(item, _JSON_OPTIONS).alias("item"),
    )

"""Organisation- and cluster-specific settings, which all jobs read from the Spark session config."""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from costloom.functions.usage import SIZE_SCALES, SPECIAL_DESCRIPTIONS

DEFAULT_PROJECT_SETTING = "spark.costloom.defaultProject"
DESCRIPTIONS_SETTING = "spark.costloom.specialDescriptions"
SIZE_SCALES_SETTING = "spark.costloom.sizeScales"
BROADCAST_LIMIT_SETTING = "spark.costloom.broadcastBytes"
PLAIN_CSV_SETTING = "spark.costloom.plainCsvLines"


def default_project(spark: SparkSession) -> str:
    """Return the project for exports generated before project tags were enabled."""
    return spark.conf.get(DEFAULT_PROJECT_SETTING, "legacy-default")


def special_descriptions(spark: SparkSession) -> Mapping[str, str]:
    """The description of the tax, support and rounding lines. The setting is JSON, such as {"VAT": "Sales tax"}."""
    return SPECIAL_DESCRIPTIONS | json.loads(spark.conf.get(DESCRIPTIONS_SETTING, "{}"))


def size_scales(spark: SparkSession) -> Mapping[str, int]:
    """The weight of each instance size. The setting is JSON that adds or changes sizes, such as {"12xlarge": 192}."""
    return SIZE_SCALES | json.loads(spark.conf.get(SIZE_SCALES_SETTING, "{}"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(64 * 1024 * 1024)))


def plain_csv_lines(spark: SparkSession) -> int:
    """Return the maximum number of line items per uncompressed CSV write. The default fits in a spreadsheet."""
    return int(spark.conf.get(PLAIN_CSV_SETTING, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

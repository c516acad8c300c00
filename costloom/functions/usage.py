"""Column expressions that classify line items by platform, instance type and instance size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from costloom.functions.cells import first_match, substring_after, map_lookup

# Columns used to classify a line item.
DESCRIPTION_COLUMNS = ("product_name", "usage_type", "item_description")

# The provider's product names.
EC2_PRODUCT = "Amazon Elastic Compute Cloud"
DYNAMODB_PRODUCT = "Amazon DynamoDB"
RDS_PRODUCTS = ("Amazon RDS Service", "Amazon Relational Database Service")

TAX = "VAT"
SUPPORT = "Support"

# The exact descriptions of the tax, support and rounding lines on a Chinese-language bill.
SPECIAL_DESCRIPTIONS = {
    TAX: "税金 VAT 类型",
    SUPPORT: "Recurring Fee",
    "Round": "由于整合账单和小时行项目计算流程，该行项目包含舍入错误。",
}

# Normalization factor of each instance size, relative to micro. Unlisted sizes default to 1.
SIZE_SCALES = {
    "micro": 1,
    "small": 2,
    "medium": 4,
    "large": 8,
    "xlarge": 16,
    "2xlarge": 32,
    "4xlarge": 64,
    "8xlarge": 128,
    "10xlarge": 160,
    "16xlarge": 256,
    "32xlarge": 512,
    "64xlarge": 1024,
    "128xlarge": 2048,
}

# Either a (keyword, label) pair, or a string used as both keyword and label.
Keyword = str | tuple[str, str]

# Products whose usage type contains the instance type after a colon, as in "BoxUsage:m4.large".
SIZED_PRODUCTS = ("Amazon ElastiCache", "Amazon Redshift", *RDS_PRODUCTS, EC2_PRODUCT)

# Per product, the `usage_type` keywords that determine the usage class, in priority order.
USAGE_KEYWORDS: dict[tuple[str, ...], Sequence[Keyword]] = {
    (DYNAMODB_PRODUCT,): [
        ("write", "WriteCapacity"),
        ("Write", "WriteCapacity"),
        ("read", "ReadCapacity"),
        ("Read", "ReadCapacity"),
        "TimedStorage",
    ],
    ("Amazon Simple Storage Service",): [
        "DataTransfer",
        "EarlyDelete",
        "Requests",
        "TimedStorage",
    ],
    ("Amazon Simple Queue Service",): ["Requests"],
    ("Amazon Simple Notification Service",): [
        "DataTransfer",
        "DeliveryAttempts",
        "Requests",
    ],
    ("AmazonCloudWatch",): ["DataProcessing"],
    ("AWS CloudTrail",): ["EventsRecorded"],
    RDS_PRODUCTS: ["DataTransfer", "CloudFront"],
    (EC2_PRODUCT,): ["LoadBalancer", "DataTransfer", "DataProcessing", "CloudFront"],
}

# Per product, the `item_description` keywords that determine the platform, in priority order.
PLATFORM_KEYWORDS: dict[tuple[str, ...], Sequence[Keyword]] = {
    ("Amazon ElastiCache",): [("Memcached", "ElastiCache"), "Redis"],
    ("Amazon Simple Storage Service",): ["Glacier"],
    RDS_PRODUCTS: ["MySQL", "SQL Server", "PostgreSQL", "Oracle"],
    (EC2_PRODUCT,): [
        "Linux",
        ("linux", "Linux"),
        "RHEL",
        "Windows",
        ("windows", "Windows"),
        "SQL Std",
        ("LoadBalancer", "ELB"),
        ("load balancer", "ELB"),
        ("Elastic IP", "EIP"),
    ],
}

# Fallback platform keywords, matched against `usage_type` when the description has no match.
PLATFORM_USAGE_KEYWORDS: dict[tuple[str, ...], Sequence[Keyword]] = {
    (EC2_PRODUCT,): ["EBSOptimized", "EBS", ("CW", "CloudWatch")],
}

# Short product names, used as the platform when no keyword matches.
SHORT_NAMES = {
    DYNAMODB_PRODUCT: "DynamoDB",
    "Amazon ElastiCache": "ElastiCache",
    "Amazon Redshift": "Redshift",
    "Amazon Simple Storage Service": "S3",
    "Amazon Simple Queue Service": "SQS",
    "Amazon Simple Notification Service": "SNS",
    "AmazonCloudWatch": "CloudWatch",
    "AWS CloudTrail": "CloudTrail",
    **dict.fromkeys(RDS_PRODUCTS, "RDS"),
    EC2_PRODUCT: "EC2",
}


def _match_first_keyword(
    text: Column, rules: Mapping[tuple[str, ...], Sequence[Keyword]]
) -> Column:
    """Return the label of the product's highest-priority keyword found in `text`."""

    def match_keywords(keywords: Sequence[Keyword]) -> Column:
        pairs = [
            (keyword, keyword) if isinstance(keyword, str) else keyword
            for keyword in keywords
        ]
        return first_match((text.contains(keyword), label) for keyword, label in pairs)

    product = F.col("product_name")
    return first_match(
        (product.isin(*products), match_keywords(keywords))
        for products, keywords in rules.items()
    )


def _has_description_fields() -> Column:
    """Check that all description columns are non-null.

    The higher-order function is deliberate: it excludes the classification rules from whole-stage codegen.
    Otherwise the generated method exceeds the JVM's 8000-byte JIT limit and the stage runs at half speed.
    """
    return F.forall(F.array(*DESCRIPTION_COLUMNS), F.isnotnull)


def charge_label(descriptions: Mapping[str, str]) -> Column:
    """Return the label (VAT, Support or Round) whose description exactly matches `item_description`."""
    return map_lookup(
        F.col("item_description"), {text: label for label, text in descriptions.items()}
    )


def instance_type() -> Column:
    """Return the instance type or usage class of a regular charge, falling back to `usage_type`."""
    usage_type = F.col("usage_type")
    parsed_type = F.when(
        F.col("product_name").isin(*SIZED_PRODUCTS), substring_after(usage_type, ":")
    )
    return F.when(
        _has_description_fields(),
        F.coalesce(
            parsed_type, _match_first_keyword(usage_type, USAGE_KEYWORDS), usage_type
        ),
    )


def platform() -> Column:
    """Return the operating system, engine or service of a regular charge, falling back to `product_name`."""
    product = F.col("product_name")
    return F.when(
        _has_description_fields(),
        F.coalesce(
            _match_first_keyword(F.col("item_description"), PLATFORM_KEYWORDS),
            _match_first_keyword(F.col("usage_type"), PLATFORM_USAGE_KEYWORDS),
            map_lookup(product, SHORT_NAMES),
            product,
        ),
    )


def instance_size(type_name: Column) -> Column:
    """Return the text after the last dot ("large" for "db.m4.large"), or the whole string if it has no dot."""
    return F.substring_index(type_name, ".", -1)


def instance_series(type_name: Column) -> Column:
    """Return the text before the last dot ("db.m4" for "db.m4.large"), or the whole string if it has no dot."""
    before_dot = F.left(
        type_name, F.length(type_name) - F.length(instance_size(type_name)) - 1
    )
    return F.when(type_name.contains("."), before_dot).otherwise(type_name)


def instance_scale(size: Column, scales: Mapping[str, int]) -> Column:
    return F.coalesce(map_lookup(size, scales, "int"), F.lit(1))


def is_box_usage() -> Column:
    """Check whether `usage_type` indicates a running instance."""
    return F.col("usage_type").contains("BoxUsage:")


def is_instance_hour() -> Column:
    return (F.col("product_name") == EC2_PRODUCT) & is_box_usage()


def monitored_instance_id() -> Column:
    """Return the monitored instance's ID for monitoring charges, and null for all other line items."""
    resource_id = F.col("resource_id")
    marker = "instance/"
    is_monitoring = (F.col("product_name") == EC2_PRODUCT) & F.col(
        "usage_type"
    ).contains("MetricMonitorUsage")
    return F.when(
        is_monitoring & ~resource_id.startswith(marker),
        substring_after(resource_id, marker),
    )

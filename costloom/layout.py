"""Bill schema definitions: column names, types and order.

DataFrames and Parquet tables use the snake-case names. CSV files use the provider's header names,
so that spreadsheets and warehouse loads built for the provider's export keep working.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(20, 10)
TOTAL_TYPE = DecimalType(30, 10)
UNITS_TYPE = DecimalType(25, 10)
UNITS_TOTAL_TYPE = DecimalType(35, 10)

# Columns of the provider's detailed billing export and their CSV headers, in file order.
EXPORT_HEADERS = {
    "invoice_id": "InvoiceID",
    "payer_account_id": "PayerAccountId",
    "linked_account_id": "LinkedAccountId",
    "record_type": "RecordType",
    "record_id": "RecordId",
    "product_name": "ProductName",
    "rate_id": "RateId",
    "subscription_id": "SubscriptionId",
    "pricing_plan_id": "PricingPlanId",
    "usage_type": "UsageType",
    "operation_name": "Operation",
    "availability_zone": "AvailabilityZone",
    "reserved_instance": "ReservedInstance",
    "item_description": "ItemDescription",
    "usage_start": "UsageStartDate",
    "usage_end": "UsageEndDate",
    "usage_quantity": "UsageQuantity",
    "blended_rate": "BlendedRate",
    "blended_cost": "BlendedCost",
    "unblended_rate": "UnBlendedRate",
    "unblended_cost": "UnBlendedCost",
    "resource_id": "ResourceId",
    "tag_project": "user:Project",
    "tag_name": "user:Name",
    "tag_bill": "user:Bill",
    "tag_billtag": "user:billTag",
    "tag_division": "user:Division",
    "tag_customer": "user:Customer",
}

# Columns added by the bill calculation and their CSV headers, in file order.
DERIVED_HEADERS = {
    "project_group": "ProjectGroup",
    "cost_division": "CostDivision",
    "instance_type": "InstanceType",
    "platform": "Platform",
    "adjusted_cost": "AdjustedCost",
    "total_cost": "TotalCost",
    "bill_start": "BillStart",
    "bill_stop": "BillStop",
    "bill_terminate": "BillTerminate",
    "bill_cycle": "BillCycle",
    "instance_series": "InstanceSeries",
    "instance_size": "InstanceSize",
    "instance_scale": "InstanceScale",
    "instance_usage": "InstanceUsage",
}

BILL_HEADERS = EXPORT_HEADERS | DERIVED_HEADERS | {"null_rate": "NullRate"}

AMOUNT_COLUMNS = (
    "usage_quantity",
    "blended_rate",
    "blended_cost",
    "unblended_rate",
    "unblended_cost",
)
TIMESTAMP_COLUMNS = ("usage_start", "usage_end")
SECONDARY_TAG_COLUMNS = ("tag_bill", "tag_billtag", "tag_division", "tag_customer")

EXPORT_COLUMNS = tuple(EXPORT_HEADERS)
RAW_COLUMNS = tuple(column for column in EXPORT_COLUMNS if column != "record_type")
CALCULATED_COLUMNS = (
    *(column for column in RAW_COLUMNS if column not in SECONDARY_TAG_COLUMNS),
    *DERIVED_HEADERS,
)

# A bill is one delivery of one month's data. A DataFrame can hold many bills, so every aggregation
# and join in the calculation includes this key.
BILL_KEY = ("source_month", "delivery_id")

# Sort key that determines a resource's first tag. Rounding lines sort after all line items.
FILE_ORDER = ("is_rounding", "line_id")

LINE_ITEM = "LineItem"
ROUNDING = "Rounding"
ACCOUNT_TOTAL = "AccountTotal"
CHARGE_TYPES = (LINE_ITEM, ROUNDING)
RECORD_TYPES = (*CHARGE_TYPES, ACCOUNT_TOTAL, "InvoiceTotal", "StatementTotal")

FINAL = "final"
ESTIMATED = "estimated"

# Source feeds: zipped single-payer exports, delivered exports, and files from an external tool.
ARCHIVE = "archive"
EXPORT = "export"
OUTSIDE = "outside"

# Calculated bills are stored and published by month and payer. Only the export feed has deliveries.
PAYER_MONTH_KEY = ("source_month", "payer_account_id")
VERSION_COLUMNS = ("feed", "status", "delivery_id")
BILL_VERSION_KEY = (*PAYER_MONTH_KEY, *VERSION_COLUMNS)
NO_DELIVERY_ID = 0

_COLUMN_TYPES = {
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT_TYPE),
    **dict.fromkeys(
        (*TIMESTAMP_COLUMNS, "bill_start", "bill_stop", "bill_terminate", "created_at"),
        TimestampNTZType(),
    ),
    **dict.fromkeys(
        ("adjusted_cost", "total_cost", "gross_cost", "null_rate"), DoubleType()
    ),
    **dict.fromkeys(
        ("line_id", "delivery_id", "archive_id", "record_no", "entry_no", "batch_id"),
        LongType(),
    ),
    **dict.fromkeys(("bill_version", "filing_no", "line_count"), LongType()),
    **dict.fromkeys(
        ("is_rounding", "is_retired", "is_changed", "has_gaps"), BooleanType()
    ),
    **dict.fromkeys(("instance_scale", "bucket"), IntegerType()),
    "billed_cost": TOTAL_TYPE,
    "instance_usage": UNITS_TYPE,
}


def build_bill_schema(columns: Iterable[str]) -> StructType:
    """Build the typed bill schema for `columns`. Provider IDs are strings to preserve leading zeros."""
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )

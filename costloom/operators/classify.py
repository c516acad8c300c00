"""Classify bill line items. Descriptions and size weights default to the session settings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from costloom import settings
from costloom.functions import usage
from costloom.layout import BILL_KEY
from costloom.session import cache_expressions


def label_charges(
    bill: DataFrame, descriptions: Mapping[str, str] | None = None
) -> DataFrame:
    """Add `charge_label` to tax, support and rounding line items, and use it as their usage type.

    Tax also becomes a separate product, so that it is not pooled with the product it was charged on.
    """
    descriptions = (
        settings.special_descriptions(bill.sparkSession)
        if descriptions is None
        else descriptions
    )
    label = F.col("charge_label")
    return bill.withColumn(
        "charge_label", usage.charge_label(descriptions)
    ).withColumns(
        {
            "usage_type": F.coalesce(label, "usage_type"),
            "product_name": F.when(label == usage.TAX, label).otherwise(
                F.col("product_name")
            ),
        }
    )


def add_instance_scale(
    df: DataFrame, scales: Mapping[str, int] | None = None
) -> DataFrame:
    """Derive `instance_series`, `instance_size` and `instance_scale` from `instance_type`."""
    scales = settings.size_scales(df.sparkSession) if scales is None else scales
    type_name = F.col("instance_type")
    parsed = df.withColumns(
        {
            "instance_series": usage.instance_series(type_name),
            "instance_size": usage.instance_size(type_name),
        }
    )
    return parsed.withColumn(
        "instance_scale", usage.instance_scale(F.col("instance_size"), scales)
    )


@cache_expressions
def _usage_classes() -> dict[str, Column]:
    return {
        "instance_type": F.coalesce("charge_label", usage.instance_type()),
        "platform": F.coalesce("charge_label", usage.platform()),
    }


def classify(
    bill: DataFrame,
    descriptions: Mapping[str, str] | None = None,
    scales: Mapping[str, int] | None = None,
) -> DataFrame:
    """Derive each line item's label, platform, instance type and size from its description columns.

    `instance_usage` is the quantity weighted by size, so that hours can be summed across instance sizes.
    """
    with_scale = add_instance_scale(
        label_charges(bill, descriptions).withColumns(_usage_classes()), scales
    )
    # A low-precision factor keeps the product within 38 digits, which preserves all ten decimal places.
    units = F.col("usage_quantity") * F.col("instance_scale").cast("decimal(5,0)")
    precision = bill.schema["usage_quantity"].dataType.precision + 5
    return with_scale.withColumn(
        "instance_usage", units.cast(DecimalType(precision, 10))
    )


def aggregate_and_classify(
    bill: DataFrame, by: Sequence[Column | str] = (), measures: Sequence[Column] = ()
) -> DataFrame:
    """Sum quantity and cost per bill, description and `by`, then classify once per group instead of per line item."""
    sums = [
        F.sum(column).alias(column) for column in ("usage_quantity", "unblended_cost")
    ]
    return classify(
        bill.groupBy(*BILL_KEY, *usage.DESCRIPTION_COLUMNS, *by).agg(*sums, *measures)
    )

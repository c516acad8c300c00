"""Tests for column expressions, using hand-calculated cases."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costloom.functions.cells import clean_project, parse_amount, parse_timestamp
from costloom.functions.times import epoch_seconds, truncate_to_hour, shift_month
from costloom.functions.usage import EC2_PRODUCT, RDS_PRODUCTS, DYNAMODB_PRODUCT
from costloom.months import months_in_scope
from costloom.operators.classify import classify
from tests.support import rows_of, override_settings

S3_PRODUCT_NAME = "Amazon Simple Storage Service"


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(df.select("text", expression(F.col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_amount(spark, ansi):
    valid_amounts = {
        "12.5": "12.5",
        "+3": "3",
        "17170000E-8": "0.1717",
        "0.00000000005": "0.0000000001",
        "-0.00000000005": "-0.0000000001",
        "9999999999.9999999999": "9999999999.9999999999",
        "0" * 50 + "1." + "0" * 50: "1",
        "1e-999999999": "0",
        "0e99": "0",
    }
    invalid_amounts = [
        None,
        "",
        " 1",
        "1\n",
        "1.",
        ".5",
        "NaN",
        "1,204.50",
        "1e10",
        "1e999999999",
        "9999999999.99999999995",
    ]
    expected = {
        text: Decimal(value) for text, value in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, parse_amount, expected) == expected


def test_parse_timestamp(spark):
    out_of_range = ["2023-02-29 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00"]
    unsupported_formats = [
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00 ",
        "now",
    ]
    expected = dict.fromkeys([*out_of_range, *unsupported_formats, None]) | {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-01 00:00:00.25": datetime(2024, 1, 1, microsecond=250_000),
    }
    assert evaluate_expression(spark, parse_timestamp, expected) == expected


def test_clean_project_removes_only_ascii_whitespace_and_null_markers(spark):
    expected = {
        " a b\t\r\n": "a b",
        "\u00a0a": "\u00a0a",
        " nan ": None,
        "N/A": None,
        "\t": None,
        "null": "null",
    }
    assert evaluate_expression(spark, clean_project, expected) == expected


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_time = "2024-03-10 02:30:00.5"
    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hours = evaluate_expression(
            spark, lambda col: truncate_to_hour(parse_timestamp(col)), [dst_gap_time]
        )
        utc_seconds = evaluate_expression(
            spark, lambda col: epoch_seconds(parse_timestamp(col)), [dst_gap_time]
        )
        shanghai_seconds = evaluate_expression(
            spark,
            lambda col: epoch_seconds(parse_timestamp(col), "Asia/Shanghai"),
            [dst_gap_time],
        )
    assert hours[dst_gap_time] == datetime(2024, 3, 10, 2)
    assert (
        utc_seconds[dst_gap_time]
        == Decimal("1710037800.5")
        == shanghai_seconds[dst_gap_time] + 8 * 3600
    )


def test_shift_month_crosses_year_boundary(spark):
    assert evaluate_expression(
        spark, lambda month: shift_month(month, 1), ["2023-12"]
    ) == {"2023-12": "2024-01"}
    assert evaluate_expression(
        spark, lambda month: shift_month(month, -1), ["2024-01"]
    ) == {"2024-01": "2023-12"}


@pytest.mark.parametrize(
    ("scope", "bounds", "expected"),
    [
        ("all", {"start": "2023-11"}, ["2023-11", "2023-12", "2024-01"]),
        ("latest", {}, ["2024-01"]),
        ("last", {}, ["2023-12"]),
        ("month", {"start": "2020-05"}, ["2020-05"]),
        ("range", {"start": "2020-05", "end": "2020-06"}, ["2020-05", "2020-06"]),
        ("lookback", {"lookback": 1}, ["2023-12", "2024-01"]),
        ("range", {"start": "2020-06", "end": "2020-05"}, []),
        ("month", {"start": "2020-13"}, []),
        ("range", {"start": "2005-12", "end": "2006-02"}, []),
    ],
)
def test_months_in_scope(scope, bounds, expected):
    assert months_in_scope(scope, "2024-01", **bounds) == expected


def test_unknown_scope_raises():
    with pytest.raises(ValueError, match="Unknown scope"):
        months_in_scope("yesterday", "2024-01")


def classify_descriptions(spark, rows, **rules):
    lines_df = spark.createDataFrame(
        rows, "product_name string, usage_type string, item_description string"
    )
    return classify(
        lines_df.withColumn("usage_quantity", F.lit(2).cast("decimal(20,10)")), **rules
    )


def test_classification(spark):
    expected = {
        (EC2_PRODUCT, "BoxUsage:m4.xlarge", "linux hour"): (
            "Linux",
            "m4.xlarge",
            "m4",
            16,
        ),
        (EC2_PRODUCT, "BoxUsage:m5.12xlarge", "RHEL hour"): (
            "RHEL",
            "m5.12xlarge",
            "m5",
            1,
        ),
        (EC2_PRODUCT, "BoxUsage:c4.2xlarge", "Windows with SQL Std"): (
            "Windows",
            "c4.2xlarge",
            "c4",
            32,
        ),
        (EC2_PRODUCT, "CW:Metric", "per metric"): ("CloudWatch", "Metric", "Metric", 1),
        (EC2_PRODUCT, "DataProcessing-Bytes", "load balancer data"): (
            "ELB",
            "DataProcessing",
            "DataProcessing",
            1,
        ),
        (EC2_PRODUCT, "EBSOptimized:m4.16xlarge", "per hour"): (
            "EBSOptimized",
            "m4.16xlarge",
            "m4",
            256,
        ),
        (EC2_PRODUCT, "EBS:VolumeUsage.gp2", "per GB"): (
            "EBS",
            "VolumeUsage.gp2",
            "VolumeUsage",
            1,
        ),
        (EC2_PRODUCT, "CloudFront-Out-Bytes", "per GB"): (
            "EC2",
            "CloudFront",
            "CloudFront",
            1,
        ),
        (RDS_PRODUCTS[0], "InstanceUsage:db.t2.small", "MySQL hour"): (
            "MySQL",
            "db.t2.small",
            "db.t2",
            2,
        ),
        (RDS_PRODUCTS[1], "DataTransfer-In-Bytes", "per GB"): (
            "RDS",
            "DataTransfer",
            "DataTransfer",
            1,
        ),
        (S3_PRODUCT_NAME, "EarlyDelete-ByteHrs", "Glacier delete"): (
            "Glacier",
            "EarlyDelete",
            "EarlyDelete",
            1,
        ),
        (DYNAMODB_PRODUCT, "ReadCapacityUnit-Hrs", "per unit"): (
            "DynamoDB",
            "ReadCapacity",
            "ReadCapacity",
            1,
        ),
        ("Amazon ElastiCache", "Node:m3.large", "Memcached or Redis"): (
            "ElastiCache",
            "m3.large",
            "m3",
            8,
        ),
        ("Other Service", "Unit:x.large", "per unit"): (
            "Other Service",
            "Unit:x.large",
            "Unit:x",
            8,
        ),
        (EC2_PRODUCT, None, "Linux hour"): (None, None, None, 1),
        (None, None, "Recurring Fee"): ("Support", "Support", "Support", 1),
    }
    result_df = classify_descriptions(spark, list(expected)).select(
        "platform", "instance_type", "instance_series", "instance_scale"
    )
    assert result_df.collect() == list(expected.values())


def test_classify_accepts_custom_descriptions_and_scales(spark):
    rows = [
        (EC2_PRODUCT, "BoxUsage:m5.12xlarge", "Linux"),
        (EC2_PRODUCT, None, "Sales tax"),
    ]
    result_df = classify_descriptions(
        spark, rows, descriptions={"VAT": "Sales tax"}, scales={"12xlarge": 192}
    )
    assert rows_of(result_df, "product_name", "instance_usage") == [
        (EC2_PRODUCT, 384),
        ("VAT", 2),
    ]

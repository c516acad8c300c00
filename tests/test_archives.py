"""Test zipped export ingestion against a pure-Python reference reader."""

import csv
import io
import random
import re
import warnings
import zipfile
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom import plans, streaming
from costloom.layout import (
    AMOUNT_COLUMNS,
    EXPORT_HEADERS,
    RAW_COLUMNS,
    TIMESTAMP_COLUMNS,
)
from tests.support import assert_same_rows, rows_of, write_tables

NULL_TOKENS = ("", "nan", "NaN", "NA", "N/A", "NULL")
HEADER = "RecordType,UnBlendedCost,user:Project\n"


def make_zip(*members, compression=zipfile.ZIP_STORED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.simplefilter("ignore")
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


# Synthetic archives, most of them deliberately corrupt or malformed.
EDGE_CASE_ARCHIVES = [
    make_zip(
        (
            "a-2023-01.csv",
            HEADER
            + 'LineItem,1, x \nLineItem,2\nRounding,3,"a\r\n""b""\\"\nLineItem,4,nan\nSum,9,',
        )
    ),
    make_zip(
        ("b-2023-01.csv", "\ufeffUnBlendedCost,Extra,RecordType\r\n5,x,LineItem\r\n"),
        ("notes.txt", "hello"),
    ),
    make_zip(
        ("c-2023-02.csv", HEADER + "LineItem,6,old\n"),
        ("c-2023-02.csv", HEADER + "LineItem,7,\n"),
    ),
    make_zip(
        ("d-2023-13.csv", HEADER + "LineItem,8,x\n"),
        ("d-2023-03.csv", "A,B\n1,2\n"),
        ("d-2023-04.csv", HEADER),
    ),
    make_zip(("e-2023-02.csv", HEADER + "LineItem,1,x\n"))[:-30],
    make_zip(
        ("f-2023-02.csv", (HEADER + "LineItem,1,x\n" * 20_000).encode() + b"\xff")
    ),
    make_zip(("g-2023-02.csv", HEADER + "LineItem,1,checksum\n")).replace(
        b"checksum", b"mismatch"
    ),
    make_zip(
        (
            "in/h-2023-02.csv",
            HEADER + "LineItem,1,x\n" * 9000 + "LineItem,n/a," + "y" * 200_000,
        )
    ),
    b"",
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rows = [
        {"archive_id": n, "object_key": "same.zip", "zip_bytes": content}
        for n, content in enumerate(EDGE_CASE_ARCHIVES)
    ]
    return write_tables(tmp_path_factory.mktemp("archives"), export_archives=rows)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_charges(data_dir):
    """Yield ((archive ID, member, record number, month), record keyed by header) for each readable charge."""
    csv.field_size_limit(10**6)
    for row in pq.read_table(f"{data_dir}/export_archives.parquet").to_pylist():
        if not zipfile.is_zipfile(io.BytesIO(row["zip_bytes"])):
            continue
        archive = zipfile.ZipFile(io.BytesIO(row["zip_bytes"]))
        for name in {
            name
            for name in archive.namelist()
            if re.search(r"\d{4}-(0[1-9]|1[0-2])\.csv$", name)
        }:
            try:
                header, *records = csv.reader(
                    io.StringIO(archive.read(name).decode("utf-8-sig"), newline="")
                )
            except (zipfile.BadZipFile, UnicodeDecodeError):
                continue
            for record_no, fields in enumerate(records, start=1):
                record = dict(zip(header, fields))
                if len(fields) == len(header) and record.get("RecordType") in (
                    "LineItem",
                    "Rounding",
                ):
                    yield (row["archive_id"], name, record_no, name[-11:-4]), record


def reference_value(record, column):
    text = record.get(EXPORT_HEADERS[column])
    if column == "tag_project":
        text = "legacy-default" if text is None else text.strip(" \t\n\r\v\f")
        return None if text in NULL_TOKENS else text
    if text and column in AMOUNT_COLUMNS:
        is_valid_amount = (
            re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text)
            and abs(Decimal(text)) < 10**10
        )
        return (
            Decimal(text).quantize(Decimal("1e-10"), ROUND_HALF_UP)
            if is_valid_amount
            else None
        )
    if text and column in TIMESTAMP_COLUMNS:
        try:
            return datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
            )
        except ValueError:
            return None
    return text or None


def test_ingest_keeps_every_readable_charge(spark, data_dir):
    expected = [
        (*key, *(reference_value(record, column) for column in RAW_COLUMNS))
        for key, record in reference_charges(data_dir)
    ]
    assert_same_rows(plans.ingest_zipped_exports(spark, data_dir).collect(), expected)


def test_ingest_quarantines_corrupt_input_and_is_idempotent(spark, odd_dir, root):
    for _ in range(2):
        lines = plans.ingest_zipped_exports(spark, odd_dir, root)
    assert rows_of(
        spark.read.parquet(f"{root}/archive_quarantine"),
        "archive_id",
        "record_no",
        "problem",
    ) == [
        (0, 2, "wrong_field_count"),
        (3, None, "no_record_type"),
        (4, None, "unreadable_archive"),
        (5, None, "unreadable_member"),
        (6, None, "unreadable_member"),
    ]
    raw_csv = spark.read.csv(
        f"{root}/archive_raw_csv", header=True, multiLine=True, escape='"'
    )
    assert (raw_csv.count(), len(raw_csv.columns)) == (
        lines.count(),
        len(RAW_COLUMNS) + 1,
    )


def test_legacy_extract(spark, data_dir, root):
    items_by_member = defaultdict(list)
    for key, record in reference_charges(data_dir):
        if record["RecordType"] == "LineItem":
            project = record.get("user:Project", "legacy-default")
            project = None if project in NULL_TOKENS else project
            items_by_member[key[:2]].append(
                (*key, project, reference_value(record, "unblended_cost"))
            )
    latest_month, expected = max(items[0][3] for items in items_by_member.values()), []
    for items in items_by_member.values():
        total_cost = sum(cost or 0 for *_, cost in items)
        untagged_cost = sum(cost or 0 for *_, project, cost in items if project is None)
        uplift_rate = (
            1.0
            if untagged_cost == 0
            else (
                None
                if total_cost == untagged_cost
                else float(total_cost / (total_cost - untagged_cost))
            )
        )
        expected += [(*item, uplift_rate, item[3] == latest_month) for item in items]
    assert_same_rows(
        plans.legacy_uplift_extract(spark, data_dir, root).collect(), expected
    )

    expected_counts = {
        "monthly": len(expected),
        "history": len(expected),
        "current": sum(row[-1] for row in expected),
    }
    for name, row_count in {**expected_counts, "header_sample": 1}.items():
        assert (
            spark.read.csv(
                f"{root}/extract/{name}", header=True, multiLine=True, escape='"'
            ).count()
            == row_count
        )


def test_streaming_ingest_totals_match_reference(spark, data_dir):
    charges_by_month_and_payer = defaultdict(list)
    for (archive_id, _, _, month), record in reference_charges(data_dir):
        charge = (
            archive_id,
            reference_value(record, "tag_project"),
            reference_value(record, "unblended_cost") or 0,
        )
        charges_by_month_and_payer[
            month, reference_value(record, "payer_account_id")
        ].append(charge)
    expected = [
        (
            *key,
            len(set(archive_ids)),
            len(archive_ids),
            projects.count(None),
            sum(costs),
        )
        for key, charges in charges_by_month_and_payer.items()
        for archive_ids, projects, costs in [zip(*charges)]
    ]
    assert_same_rows(
        streaming.stream_archive_ingest(spark, data_dir).collect(), expected
    )


def make_payer_export(month, *lines):
    header = (
        "RecordType,InvoiceID,PayerAccountId,ResourceId,UnBlendedCost,user:Project\n"
    )
    return make_zip(
        (f"bill-{month}.csv", header + "".join(f"LineItem,{line}\n" for line in lines))
    )

"""Tests for parallel CSV reads on synthetic data, using the standard library parser as a reference."""

import csv
import io
import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from costloom.operators.attribution import deduplicate_overrides
from costloom.sources.csv_files import read_bill_files, read_lookup_csv
from costloom.sources.quoting import find_record_ends
from tests.support import rows_of, override_settings

CSV_FRAGMENTS = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\r", "\\", "#"]


@pytest.fixture
def tiny_splits(spark):
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "400",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with override_settings(spark, split_settings):
        yield


@examples(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40))
def test_record_boundaries_match_stdlib_parser(fragments):
    data = "".join(fragments).encode()
    end_offsets = find_record_ends(data).tolist()
    chunks = [
        data[start:stop].decode()
        for start, stop in zip([0, *end_offsets], [*end_offsets, len(data)])
        if stop > start
    ]
    parsed = [list(csv.reader(io.StringIO(chunk, newline=""))) for chunk in chunks]
    assert parsed == [
        [record] for record in csv.reader(io.StringIO(data.decode(), newline=""))
    ]


def test_reads_bills_with_multiline_fields_in_parallel(spark, tmp_path, tiny_splits):
    rng = random.Random(0)
    descriptions = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(120)
    ]
    # These two values span several splits whose contents give no indication of being inside a quoted field.
    descriptions[40:42] = ["looks like,1\n" * 120, '"",""\n' * 150]
    paths = [str(tmp_path / name) for name in ("quoted.csv", "minimal.csv")]
    for path, quoting, line_ending in zip(
        paths, (csv.QUOTE_ALL, csv.QUOTE_MINIMAL), ("\n", "\r\n")
    ):
        with open(path, "w", encoding="utf-8-sig", newline="") as file:
            records = [
                ("ItemDescription", "TotalCost"),
                *((text, n) for n, text in enumerate(descriptions)),
            ]
            csv.writer(file, quoting=quoting, lineterminator=line_ending).writerows(
                records
            )
    lines_df = read_bill_files(spark, paths, ["item_description", "total_cost"])
    assert rows_of(lines_df) == [
        (file_index, n + 1, text or None, n)
        for file_index in (0, 1)
        for n, text in enumerate(descriptions)
    ]
    assert len(lines_df.inputFiles()) > 20


def test_lookup_deduplication_keeps_first_entry_across_splits(
    spark, tmp_path, tiny_splits
):
    path = tmp_path / "overrides.csv"
    entries = "".join(
        f'i-{n % 9},"p\n{n}"\n' if n % 2 else f'i-{n % 9},{n}" disk\n'
        for n in range(400)
    )
    path.write_text(f"\nResourceId,Project\n\n{entries}")
    expected = [(f"i-{n}", f"p\n{n}" if n % 2 else f'{n}" disk') for n in range(9)]
    assert rows_of(deduplicate_overrides(read_lookup_csv(spark, str(path)))) == expected


def test_reads_lookup_directory_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b'ResourceId,Project\ri-a,"x\ry"\ri-b\r')
    (tmp_path / "2.csv").write_bytes(b"project,Note,resource_id\nz,unused,i-a")
    (tmp_path / "3.csv").write_bytes(b"")
    rows = (
        read_lookup_csv(spark, str(tmp_path))
        .orderBy("entry_no")
        .select("resource_id", "project")
        .collect()
    )
    assert rows == [("i-a", "x\ry"), ("i-b", None), ("i-a", "z")]


@pytest.mark.parametrize("body", ['1,"never closed\n2,x\n', "1\n", "one,x\n"])
def test_malformed_bill_raises(spark, tmp_path, body):
    (tmp_path / "bill.csv").write_text(f"TotalCost,RecordId\n{body}")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_bill_files(spark, [str(tmp_path / "bill.csv")], ["total_cost"]).collect()

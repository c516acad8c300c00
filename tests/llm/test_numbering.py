import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from costloom.llm.numbering import with_row_number

SCHEMA = "team long, score long, name string"


def number_rows(spark, rows: list[tuple], rows_per_run: int):
    order_by = [F.desc_nulls_last("score"), F.asc_nulls_last("name")]
    return with_row_number(
        spark.createDataFrame(rows, SCHEMA), "place", "team", order_by, rows_per_run
    )


@pytest.mark.parametrize(
    ("rows_per_run", "broadcasts"),
    [(1000, "spark"), (7, "spark"), (7, "without_broadcast")],
)
def test_row_numbers_match_sort_order_for_any_group_size(
    request, spark, rows_per_run, broadcasts
):
    request.getfixturevalue(broadcasts)
    rng = random.Random(0)
    team_counts = Counter()
    expected = []
    teams = [1] * 300 + [None] * 50 + [2] * 8 + [3] * 7 + [4]
    rows = [
        (team, rng.choice([None, *range(20)]), rng.choice([None, "a", "b"]))
        for team in teams
    ]
    rows += [(1, 5, "a")] * 40
    for row in sorted(
        rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2] is None, row[2])
    ):
        team_counts[row[0]] += 1
        expected.append((*row, team_counts[row[0]]))
    assert Counter(
        map(tuple, number_rows(spark, rows, rows_per_run).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("n_distinct", [1, 2000])
def test_skewed_group_is_spread_across_partitions(spark, n_distinct):
    rows = [(1, n % n_distinct, "a") for n in range(2000)]
    numbered_rows = (
        number_rows(spark, rows, rows_per_run=10)
        .select("place", F.spark_partition_id())
        .collect()
    )
    assert sorted(row_number for row_number, _ in numbered_rows) == list(range(1, 2001))
    assert (
        max(Counter(partition_id for _, partition_id in numbered_rows).values()) < 1000
    )


def test_empty_input_returns_no_rows(spark):
    assert number_rows(spark, [], rows_per_run=1).collect() == []

"""Tests that sketch estimates stay within their error bounds of the exact values."""

import random
from bisect import bisect_left, bisect_right

import pytest

from costloom import reports
from costloom.definitions import load_definitions
from costloom.months import add_months
from tests.support import make_delivery, connect_duckdb, make_line, write_tables


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with far more distinct resources than sketch counters, plus a few heavy hitters."""
    rng = random.Random(2)
    export = [
        make_line(
            rng.randint(1, 3),
            resource_id=(
                f"heavy-{int(rng.expovariate(0.1))}"
                if rng.random() < 0.3
                else f"r-{rng.randrange(20_000)}"
            ),
            unblended_cost=f"{rng.gauss(1, 2):.4f}",
        )
        for _ in range(40_000)
    ]
    deliveries = [
        make_delivery(1, "2023-11"),
        make_delivery(2, "2024-01"),
        make_delivery(3, "2024-02"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        billing_export=export,
        export_deliveries=deliveries,
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_results(data_dir, query):
    """Run a DuckDB query over the `lines` CTE and return its last column, keyed by the other columns."""
    lines_sql = f"SELECT * FROM ({load_definitions()['normalize_bill']}) WHERE resource_id IS NOT NULL"
    with connect_duckdb(data_dir) as connection:
        return {
            row[:-1]: row[-1]
            for row in connection.sql(f"WITH lines AS ({lines_sql}) {query}").fetchall()
        }


def test_approx_active_resources_within_error_bounds(spark, data_dir):
    resource_ids = compute_exact_results(
        data_dir,
        "SELECT linked_account_id, source_month, list(resource_id) FROM lines GROUP BY ALL",
    )
    estimates = reports.approx_active_resources(spark, data_dir).collect()
    assert len(estimates) == len(resource_ids)
    for account, month, line_count, month_estimate, quarter_estimate in estimates:
        quarter_resources = {
            resource
            for lag in range(3)
            for resource in resource_ids.get((account, add_months(month, -lag)), [])
        }
        assert line_count == len(resource_ids[account, month])
        assert month_estimate == pytest.approx(
            len(set(resource_ids[account, month])), rel=0.05
        )
        assert quarter_estimate == pytest.approx(len(quarter_resources), rel=0.05)


def test_approx_cost_quantiles_within_error_bounds(spark, data_dir):
    daily_costs_sql = """
        SELECT source_month, product_name, resource_id, usage_start::DATE, coalesce(sum(unblended_cost), 0) AS cost
        FROM lines WHERE usage_start IS NOT NULL GROUP BY ALL"""
    exact_costs = compute_exact_results(
        data_dir,
        f"SELECT source_month, product_name, list(cost) FROM ({daily_costs_sql}) GROUP BY ALL",
    )
    estimates = reports.approx_resource_cost_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(exact_costs)
    for month, product, count, *quantiles in estimates:
        costs = sorted(map(float, exact_costs[month, product]))
        assert count == len(costs)
        for probability, cost in zip((0.5, 0.9, 0.99), quantiles):
            assert cost in costs
            assert bisect_left(costs, cost) <= (probability + 0.005) * count + 1
            assert bisect_right(costs, cost) >= (probability - 0.005) * count - 1


def test_approx_heavy_resources_within_error_bounds(spark, data_dir):
    exact_counts = compute_exact_results(
        data_dir,
        "SELECT linked_account_id, resource_id, count(*) FROM lines GROUP BY ALL",
    )
    account_totals = compute_exact_results(
        data_dir, "SELECT linked_account_id, count(*) FROM lines GROUP BY ALL"
    )
    heavy_hitters = {
        row[:2]: row
        for row in reports.approx_heavy_resources(spark, data_dir).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * account_totals[key[:1]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.account_lines == account_totals[key[:1]]
        assert (
            exact_counts[key]
            >= 0.005 * row.account_lines
            >= abs(row.estimated_lines - exact_counts[key])
        )

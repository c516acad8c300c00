"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime

import pytest

from costloom import fleet, reports
from costloom.functions.usage import SPECIAL_DESCRIPTIONS
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_line,
    rows_of,
    write_tables,
)

# Delivery n covers month n of 2024.
DELIVERIES = [make_delivery(n, f"2024-0{n}") for n in range(1, 5)]


@pytest.fixture
def run(spark, tmp_path):
    def run_report(
        job, export: list[dict], *columns: str, **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, billing_export=export, export_deliveries=DELIVERIES, **tables
        )
        return rows_of(job(spark, data_dir), *columns)

    return run_report


def make_charge_line(month: int, cost: float, quantity: int = 1, **overrides) -> dict:
    return make_line(
        month, unblended_cost=str(cost), usage_quantity=str(quantity), **overrides
    )


def test_product_project_override_applies_to_tagged_and_untagged_lines(run):
    export = [
        make_charge_line(1, 2, product_name="Amazon DynamoDB"),
        make_charge_line(
            1, 3, product_name="Amazon DynamoDB", resource_id=None, tag_project=None
        ),
        make_charge_line(1, 4, product_name=None),
        make_charge_line(1, 1, tag_project=None),
    ]
    assert run(reports.force_product_project, export) == [
        ("2024-01", None, "legacy-default", 1, 3),
        ("2024-01", "alpha", "alpha", 2, 5),
        ("2024-01", "alpha", "legacy-default", 1, 2),
    ]


def test_hours_remaining_round_down_and_ignore_support(run):
    export = [
        make_line(1, usage_start="2024-01-20 05:30:00"),
        make_line(2, usage_start="2024-03-01 00:30:00"),
        make_line(
            3,
            usage_start="2024-03-05 00:00:00",
            item_description=SPECIAL_DESCRIPTIONS["Support"],
        ),
    ]
    # January has 11 days and 17.5 hours remaining, and February is billed 1.5 hours past month end.
    actual = run(reports.bill_period, export, "source_month", "hours_remaining")
    assert actual == [("2024-01", 281), ("2024-02", -2), ("2024-03", None)]


def test_unions_latest_month_tags_with_full_cost_centre_map(run):
    export = [
        make_line(1, tag_project="old"),
        make_line(2),
        make_line(2),
        make_line(2, tag_project="unmapped"),
    ]
    centres = [
        {"project": "alpha", "project_group": group}
        for group in ("first", "second", "second")
    ] + [{}]
    assert run(
        reports.union_cost_tags,
        export,
        "origin",
        "project",
        "project_group",
        cost_centre_map=centres,
    ) == [
        ("master", None, None),
        ("master", "alpha", "first"),
        *[("master", "alpha", "second")] * 2,
        ("month", "alpha", "first"),
        ("month", "unmapped", None),
    ]


def test_cost_change_splits_into_volume_and_price_variance(run):
    export = [
        make_charge_line(1, 20, 10, usage_type="Old"),
        make_charge_line(2, 45, 15, usage_type="Old"),
        make_charge_line(2, 1, usage_type="New"),
    ]
    actual = [row[2:] for row in run(reports.price_volume_variance, export)]
    assert actual == [("New", 1, 1, 0, 0, None), ("Old", 15, 45, 10, 20, 30.0)]


def test_cost_shift_between_projects_appears_only_when_grouped_by_project(run):
    export = [
        make_charge_line(1, 20),
        make_charge_line(2, 15),
        make_charge_line(1, 5, tag_project="beta"),
        make_charge_line(2, 10, tag_project="beta"),
    ]
    actual = run(
        reports.cost_change_drivers,
        export,
        "slicing",
        "change_rank",
        "project",
        "cost",
        "previous_cost",
    )
    changes = [(1, "alpha", 15, 20), (2, "beta", 10, 5)]
    assert actual == [
        (grouping_set, *change)
        for grouping_set in ("aj", "apj", "j", "pj")
        for change in changes
    ]


def test_cost_spike_must_strictly_exceed_six_deviations(run):
    export = [
        make_charge_line(
            1, cost, tag_project=project, usage_start=f"2024-01-{day:02} 00:00:00"
        )
        for project, last_day_cost in [("alpha", 42), ("beta", 41)]
        for day, cost in enumerate([*range(1, 22), last_day_cost], start=1)
    ]
    assert run(reports.daily_cost_spikes, export) == [
        ("alpha", date(2024, 1, 22), 42, 11, 5)
    ]


def test_account_totals_reconcile_within_one_cent(run):
    lines = [make_charge_line(1, 1, linked_account_id=account) for account in "AABC"]
    stated_totals = {"A": 2.01, "B": 1.02, "D": 3}
    total_lines = [
        make_charge_line(1, cost, linked_account_id=account, record_type="AccountTotal")
        for account, cost in stated_totals.items()
    ]
    actual = run(
        reports.account_total_reconciliation,
        lines + total_lines,
        "linked_account_id",
        "line_cost",
        "verdict",
    )
    assert actual == [
        ("A", 2, "match"),
        ("B", 1, "mismatch"),
        ("C", 1, "no_total"),
        ("D", None, "no_lines"),
    ]


def test_reservation_utilization_and_purchase_advice_over_five_hours(run):
    export = [
        make_charge_line(1, 1, n, usage_start=f"2024-01-01 0{hour}:00:00")
        for hour, n in enumerate([3, 0, 1, 2, 1])
        if n
    ]
    term = {
        "start_time": datetime(2023, 1, 1),
        "end_time": datetime(2024, 1, 1, 4),
        "reservation_state": "retired",
    }
    reservations = [
        {
            "reservation_id": "r",
            "account_id": "1",
            "instance_type": "m4.large",
            "instance_count": 2,
            **term,
        }
    ]
    actual = run(
        reports.reservation_hourly_utilization, export, reservation_listing=reservations
    )
    assert actual == [(date(2024, 1, 1), "m4.large", 7, 8, 5)]
    # A large instance is 8 normalized units, so hourly usage in descending order is 24, 16, 8, 8 and 0.
    advice = [row[2:] for row in run(reports.reservation_purchase_advice, export)]
    assert advice == [(20, 24, 24, 56, 56), (40, 16, 24, 56, 48), (60, 8, 24, 56, 32)]


def test_month_end_projection_triples_cost_after_ten_of_thirty_days(run):
    april = {"invoice_id": "Estimated", "usage_start": "2024-04-10 23:00:00"}
    export = [
        make_line(3),
        make_charge_line(4, 4, **april),
        make_charge_line(4, 1, resource_id=None, tag_project=None, **april),
    ]
    assert_same_rows(
        run(reports.month_end_projection, export),
        [("2024-04", "alpha", 5.0, 15.0, 480)],
    )


@pytest.fixture(scope="module")
def fleet_dir(spark, tmp_path_factory):
    def instance(
        instance_id: str, state: str, instance_type: str = "m4.large", **fields
    ) -> dict:
        return {
            "instance_id": instance_id,
            "instance_state": {"state_name": state},
            "instance_type": instance_type,
            **fields,
        }

    def ingress_rule(
        protocol: str, from_port: int, to_port: int, cidr: str = "0.0.0.0/0"
    ) -> dict:
        return {
            "ip_protocol": protocol,
            "from_port": from_port,
            "to_port": to_port,
            "cidrs": [cidr],
        }

    groups = [{"group_id": "sg-1"}, {"group_id": "sg-2"}]
    public_interfaces = [{"association": {"public_ip": "192.0.2.1"}}]
    instances = [
        instance(
            "i-a",
            "running",
            security_groups=groups,
            network_interfaces=public_interfaces,
        ),
        instance(
            "i-b",
            "stopped",
            security_groups=groups,
            network_interfaces=public_interfaces,
        ),
        instance("i-c", "running", "t2.nano", security_groups=groups),
        instance("i-d", "running"),
    ]
    rules = [
        ingress_rule("tcp", 20, 80),
        ingress_rule("udp", 443, 443),
        ingress_rule("tcp", 3306, 3306, "10.0.0.0/8"),
    ]
    reservation_fields = {
        "product_description": "Linux/UNIX",
        "instance_type": "m4.xlarge",
        "instance_count": 2,
    }
    listings = {
        "instance_listing": [{"launch_id": "l", "instances": instances}],
        "security_group_listing": [
            {"group_id": "sg-1", "ip_permissions": rules},
            {"group_id": "sg-2", "ip_permissions": [ingress_rule("tcp", 22, 22)]},
        ],
        "volume_listing": [
            {
                "volume_id": f"vol-{suffix}",
                "attachments": [{"instance_id": f"i-{suffix}"}],
            }
            for suffix in "ab"
        ]
        + [{"volume_id": "vol-free"}],
        "address_listing": [{"public_ip": "192.0.2.2", "allocation_id": "eip-1"}],
        "balancer_listing": [{"balancer_name": "lb"}],
        "reservation_listing": [
            {"reservation_id": "r", "reservation_state": "active", **reservation_fields}
        ],
    }
    volume_charges = [
        (1, "vol-free", 1),
        (2, "vol-free", 2),
        (2, "vol-a", 3),
        (2, "vol-b", 4),
    ]
    export = [
        *(
            make_charge_line(
                month, n, n, resource_id=volume, usage_type="EBS:VolumeUsage"
            )
            for month, volume, n in volume_charges
        ),
        # The m4 cost pool totals 32 across 32 normalized units.
        make_charge_line(2, 0),
        make_charge_line(2, 0, resource_id="i-d", usage_type="BoxUsage:m4.xlarge"),
        make_charge_line(2, 2, resource_id="i-x"),
        make_charge_line(2, 30, resource_id=None),
        make_charge_line(
            2, 5, resource_id="arn:x:instance/i-a", usage_type="CW:MetricMonitorUsage"
        ),
        make_charge_line(
            2, 6, resource_id="arn:x:loadbalancer/lb", usage_type="LoadBalancerUsage"
        ),
    ]
    account_listings = {
        name: [{"account_id": "0012", **row} for row in rows]
        for name, rows in listings.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("fleet"),
        billing_export=export,
        export_deliveries=DELIVERIES,
        **account_listings,
    )


EXPECTED_FLEET_RESULTS = {
    "size_flexible_coverage": [
        ("Linux/UNIX", "m4", 16, 32, 0, 16),
        ("Linux/UNIX", "t2", 1, 0, 1, 0),
    ],
    "idle_resource_cost": [
        ("empty_balancer", "0012", "lb", 6, 6),
        ("idle_address", "0012", "192.0.2.2", 0, 0),
        ("stopped_volume", "0012", "vol-b", 4, 4),
        ("unattached_volume", "0012", "vol-free", 2, 3),
    ],
    "instance_full_cost": [
        ("0012", "i-a", "2024-02", 3, 8.0, 3.0, 5.0),
        ("0012", "i-b", "2024-02", 1, 0.0, 4.0, 0.0),
        ("0012", "i-d", "2024-02", 1, 16.0, 0.0, 0.0),
    ],
    "billed_inventory_mismatch": [
        ("0012", "i-c", "unbilled", None, "t2.nano", "running", None),
        ("0012", "i-d", "type_differs", "m4.xlarge", "m4.large", "running", 0),
        ("0012", "i-x", "unlisted", "m4.large", None, None, 2),
    ],
    "world_open_instances": [
        ("0012", "i-a", 22, "192.0.2.1", "", 2),
        ("0012", "i-a", 80, "192.0.2.1", "", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_FLEET_RESULTS)
def test_fleet_report_matches_expected_rows(spark, fleet_dir, name):
    assert_same_rows(
        getattr(fleet, name)(spark, fleet_dir).collect(), EXPECTED_FLEET_RESULTS[name]
    )

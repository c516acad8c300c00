"""Tests for the fleet rules and the fleet jobs' stored output, using hand-calculated cases."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from costloom import fleet
from costloom.sources.inputs import Inputs
from costloom.sources.schemas import FLEET_LISTINGS
from tests.support import list_data_files, rows_of, write_tables

PORT_RANGES = [
    [],
    [(0, 65535)],
    [(None, None), (80, 80)],
    [(22, 22), (400, 500)],
    [(400, 500), (22, 22)],
    [(443, 443)],
]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["", "80", "all", "433", "", ""]),
        (
            {"secure_port": 443, "any_rule": True},
            ["", "80", "all", "443", "443", "443"],
        ),
    ],
)
def test_port_classes(spark, tmp_path, options, expected):
    rules_by_group = [
        [{"from_port": low, "to_port": high} for low, high in ranges]
        for ranges in PORT_RANGES
    ]
    groups = [
        {"group_id": f"sg-{n}", "account_id": "1", "ip_permissions": rules}
        for n, rules in enumerate(rules_by_group)
    ]
    exposure_df = fleet.security_group_exposure(
        spark, write_tables(tmp_path, security_group_listing=groups), **options
    )
    assert [port_class for _, _, port_class in rows_of(exposure_df)] == expected


def instance(instance_id, state="running", instance_type="m4.large", **fields):
    return {
        "InstanceId": instance_id,
        "InstanceType": instance_type,
        "State": {"Name": state, "Code": 16},
        **fields,
    }


def make_volume(volume_id, instance_id, *projects):
    tags = [{"Key": "Project", "Value": project} for project in projects]
    return {
        "VolumeId": volume_id,
        "Attachments": [{"InstanceId": instance_id}] * bool(instance_id),
        "Tags": tags,
    }


def make_reservation(number, state, count, instance_type="m4.large"):
    fields = {
        "ProductDescription": "Linux/UNIX",
        "InstanceType": instance_type,
        "End": "2025-01-01T00:00:00+00:00",
    }
    return {
        "ReservedInstancesId": f"r-{number}",
        "State": state,
        "InstanceCount": count,
        **fields,
    }


# Synthetic AWS API responses for a single account.
WEB_SERVER = instance(
    "i-1",
    Tags=[{"Key": "Project", "Value": "old"}, {"Key": "Project", "Value": "a"}],
    SecurityGroups=[
        {"GroupName": "web", "GroupId": "sg-1"},
        {"GroupName": "ssh", "GroupId": "sg-2"},
    ],
    NetworkInterfaces=[{}, {"Association": {"PublicIp": "192.0.2.1"}}],
)
OTHER_SERVERS = [instance("i-3", "stopped"), instance("i-4", Platform="windows")]
DESCRIBE_INSTANCES_RESPONSES = [
    {
        "Reservations": [
            {"ReservationId": "l-1", "Instances": [WEB_SERVER, instance("i-2")]}
        ],
        "NextToken": "more",
    },
    {"Reservations": [{"ReservationId": "l-2", "Instances": OTHER_SERVERS}]},
    {
        "SecurityGroups": [
            {"GroupId": "sg-1", "IpPermissions": [{"FromPort": 0, "ToPort": 99}]},
            {"GroupId": "sg-2"},
        ]
    },
    {
        "Addresses": [
            {"PublicIp": "192.0.2.1", "AllocationId": "e-1", "InstanceId": "i-1"},
            {"PublicIp": "192.0.2.2"},
        ]
    },
    {
        "LoadBalancerDescriptions": [
            {"LoadBalancerName": name, "Instances": [{"InstanceId": "i-1"}]}
            for name in "xyy"
        ]
    },
    {
        "ReservedInstances": [
            make_reservation(1, "active", 1),
            make_reservation(2, "retired", 5),
        ]
    },
    {"ReservedInstances": [make_reservation(3, "active", 4, "t2")]},
    {
        "Volumes": [
            make_volume("v-1", "i-1"),
            make_volume("v-2", "i-1", "b"),
            make_volume("v-3", "i-1", "a"),
        ]
    },
    {"Volumes": [make_volume("v-4", "i-2", "b"), make_volume("v-5", None, "c")]},
]


def read_csv_rows(directory, *columns):
    records = [
        row
        for path in list_data_files(directory)
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]
    return sorted(tuple(record[column] for column in columns) for record in records)


def test_audit_responses_end_to_end(spark, tmp_path, root):
    (account_dir := tmp_path / "responses" / "account_id=0012").mkdir(parents=True)
    for index, response in enumerate(DESCRIBE_INSTANCES_RESPONSES):
        (account_dir / f"{index}.json").write_text(json.dumps(response, indent=2))
    assert rows_of(fleet.audit_responses(spark, str(account_dir.parent), root)) == [
        ("0012", "i-1", "m4.large", "running", "Linux/UNIX", 4, 2, 2, True, 2, 2, 1),
        ("0012", "i-2", "m4.large", "running", "Linux/UNIX", 0, 0, 0, False, 0, 2, 1),
        ("0012", "i-3", "m4.large", "stopped", "Linux/UNIX", 0, 0, 0, False, 0, 2, 1),
        ("0012", "i-4", "m4.large", "running", "Windows", 0, 0, 0, False, 0, 1, None),
    ]
    coverage_columns = "platform", "instance_type", "running_count", "reserved_count"
    assert read_csv_rows(f"{root}/reservation_coverage_csv", *coverage_columns) == [
        ("Linux/UNIX", "m4.large", "2", "1"),
        ("Linux/UNIX", "t2", "", "4"),
        ("Windows", "m4.large", "1", ""),
    ]
    assert read_csv_rows(
        f"{root}/exposure/report_csv",
        "project",
        "group_name",
        "port_class",
        "balancer_name",
    ) == [
        ("a", group, port_class, balancer)
        for group, port_class in (("ssh", ""), ("web", "80"))
        for balancer in "xy"
    ]
    assert read_csv_rows(f"{root}/exposure/addresses_csv", "instance_id") == [
        ("Null",),
        ("i-1",),
    ]
    assert read_csv_rows(f"{root}/unattached_volumes_csv", "volume_id", "project") == [
        ("v-5", "c")
    ]
    tag_updates_df = spark.read.parquet(f"{root}/volume_tags_to_set")
    assert rows_of(tag_updates_df, "volume_id", "current_project", "new_project") == [
        ("v-1", None, "a"),
        ("v-2", "b", "a"),
    ]
    volumes = rows_of(
        fleet.flatten_volumes(spark, f"{root}/inventory"),
        "volume_id",
        "project",
        "instance_id",
    )
    assert volumes[::2] == [
        ("v-1", None, "i-1"),
        ("v-3", "a", "i-1"),
        ("v-5", "c", None),
    ]
    reservations = rows_of(
        fleet.flatten_reservations(spark, f"{root}/inventory"),
        "reservation_id",
        "instance_count",
    )
    assert reservations == [("r-1", 1), ("r-2", 5), ("r-3", 4)]
    expiry_df = fleet.reservation_expiry_outlook(spark, f"{root}/inventory")
    assert rows_of(expiry_df, "instance_type", "end_month", "uncovered_count") == [
        ("m4.large", "2025-01", 2),
        ("t2", "2025-01", 0),
    ]


def test_flatten_load_balancers_skips_empty_balancers_and_flags_only_web_ports(
    spark, tmp_path
):
    def make_load_balancer(name, port, instance_ids):
        listeners = [{"listener": {"balancer_port": port}}]
        instances = [{"instance_id": instance_id} for instance_id in instance_ids]
        return {
            "balancer_name": name,
            "account_id": "1",
            "listeners": listeners,
            "instances": instances,
        }

    listing = [
        make_load_balancer("x", 8080, "ab"),
        make_load_balancer("x", 8080, "ab"),
        make_load_balancer("y", 443, "a"),
        make_load_balancer("z", 80, ""),
    ]
    balancers_df = fleet.flatten_load_balancers(
        spark, write_tables(tmp_path, balancer_listing=listing)
    )
    assert rows_of(balancers_df, "balancer_name", "instance_id", "web_flag") == [
        ("x", "a", "web"),
        ("x", "b", "web"),
        ("y", "a", ""),
    ]


def test_inventory_json_load_preserves_distinct_listing_rows(spark, awkward_dir, root):
    fleet.load_inventory_json(spark, awkward_dir, root)
    source = Inputs(spark, awkward_dir)
    loaded = Inputs(spark, f"{root}/inventory")
    for table_name in FLEET_LISTINGS:
        assert sorted(map(repr, loaded.table(table_name).collect())) == sorted(
            set(map(repr, source.table(table_name).collect()))
        )


def test_exposure_audit_partitions_csv_by_account_and_overwrites_tables(
    spark, awkward_dir, root
):
    row_counts = [
        fleet.fleet_exposure_audit(spark, awkward_dir, root).count() for _ in range(2)
    ]
    assert (
        row_counts[0]
        == row_counts[1]
        == spark.read.parquet(f"{root}/exposure/report").count()
    )
    addresses_df = spark.read.parquet(f"{root}/exposure/addresses")
    assert rows_of(addresses_df) == rows_of(fleet.flatten_addresses(spark, awkward_dir))
    for name in ("instances", "groups", "balancers", "addresses", "report"):
        (csv_path,) = list_data_files(
            Path(root, "exposure", f"{name}_csv", "account_id=0012")
        )
        assert csv_path.read_text(encoding="utf-8").startswith('"')

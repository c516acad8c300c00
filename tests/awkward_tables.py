"""Small synthetic input tables dominated by nulls, duplicates, ties, invalid values and boundary cases.

Values are sampled from short lists, so that keys collide and business rules interact.
"""

import random
from datetime import datetime, timedelta

from costloom.functions.usage import EC2_PRODUCT, SHORT_NAMES, SPECIAL_DESCRIPTIONS
from tests.support import make_delivery

ACCOUNTS = ["0012", "12", "a/b=c"]
INSTANCES = [f"i-{n}" for n in range(14)]
VOLUMES = [f"vol-{n}" for n in range(24)]
GROUPS = [f"sg-{n}" for n in range(40)]
ADDRESSES = [f"192.0.2.{n}" for n in range(8)]
TYPES = [
    "m4.large",
    "m4.xlarge",
    "m4.12xlarge",
    "db.t2.small",
    "plain",
    ".large",
    "m4.",
    "",
]
PROJECTS = [
    *[
        "orchard",
        "Orchard",
        " orchard\t",
        "orchard\u00a0",
        "or-chard",
        "orchad",
        "orchords",
        "orchord",
    ],
    *[
        "ore",
        "oar",
        "-",
        "果园 north",
        "果园 nort",
        "🌲 forest",
        "🌳 forest",
        'mill, "old"',
        "null",
    ],
    *[
        "a project name that is long enough to be cut into thirds " + suffix
        for suffix in ("one", "on", "two")
    ],
]
MISSING_PROJECT_VALUES = [None, None, "", " ", "nan", " N/A ", "NULL"]
AMOUNTS = [
    "0",
    "1",
    "2",
    "-1",
    "0.1",
    "0.2",
    "-0.3",
    "12.5",
    "+3",
    "15E-1",
    "0.00000000005",
    "-0.00000000015",
]
BAD_AMOUNTS = [
    None,
    "",
    " 1",
    "1\n",
    "1.",
    ".5",
    "n/a",
    "NaN",
    "1,204.50",
    "1e30",
    "9999999999.99999999995",
    "١",
]
BAD_TIMES = [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-01-05",
    "2024-01-05T01:00:00",
    "2024-01-05 24:00:00",
    "pending",
]
DESCRIPTIONS = [
    *[
        "Linux hour",
        "linux on RHEL",
        "RHEL",
        "windows SQL Std",
        "SQL Std",
        "load balancer",
        "Elastic IP",
    ],
    *[
        "Oracle or MySQL",
        "SQL Server",
        "PostgreSQL",
        "Redis",
        "Memcached or Redis",
        "Glacier",
        "Recurring Fee ",
    ],
    *[
        ' comma, "quote"\\',
        "two\nlines",
        "return\r\nand\rmore",
        "#note",
        '""',
        "\\",
        "NULL",
        "",
        None,
    ],
]
USAGE_TYPES = [
    *[
        "WriteCapacityUnit",
        "read-write",
        "ReadUnit",
        "TimedStorage-Requests",
        "EarlyDelete",
        "DeliveryAttempts",
    ],
    *[
        "CloudFront-DataTransfer",
        "CloudFront",
        "LoadBalancerUsage",
        "DataProcessing",
        "FreeEventsRecorded",
    ],
    *["EBS:Volume.gp2", "EBSOptimized:m4.large", "Node:a:b.2xlarge", "", None],
]

# (month, invoice IDs, line count) per delivery. One month has no delivery and one has an empty delivery.
DELIVERIES = [
    ("2023-08", ["100"], 60),
    ("2023-10", ["101"], 120),
    ("2023-11", ["102", None], 150),
    ("2023-12", ["103"], 150),
    ("2023-12", ["Estimated"], 60),
    ("2024-01", ["Estimated"], 90),
    ("2024-01", ["104"], 200),
    ("2024-02", ["105"], 60),
    ("2024-02", ["105", "Estimated"], 200),
    ("2024-03", ["Estimated"], 200),
    ("2024-04", ["Estimated"], 20),
    ("2024-04", ["Estimated"], 0),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    deliveries = [
        make_delivery(delivery_id, month)
        for delivery_id, (month, _, _) in enumerate(DELIVERIES, start=1)
    ]
    deliveries[1]["header_names"] = ["RecordType", None]
    deliveries[4]["created_at"] = datetime(2023, 12, 10)
    deliveries[6]["created_at"] = deliveries[5]["created_at"]
    project_names = [*PROJECTS[::2], *PROJECTS[:4:2], "", None]
    return {
        "export_deliveries": deliveries,
        "billing_export": _generate_export(rng),
        "cost_centre_map": [
            _draw(
                rng,
                project=[name],
                project_group=["g1", " g2", "", None],
                cost_division=["d1", "d,2", "", None],
            )
            for name in project_names
        ],
        "resource_overrides": [
            _draw(
                rng,
                resource_id=[*VOLUMES, "VOL-1", " vol-2", "", None],
                project=[*PROJECTS[:4], "nan", "", None],
            )
            for _ in range(14)
        ],
        "store_listing": _generate_store_listing(),
        **_generate_fleet(rng),
    }


def _draw(rng: random.Random, **choices: list) -> dict:
    return {field: rng.choice(values) for field, values in choices.items()}


def _random_nullable_list(
    rng: random.Random, make_item, max_size: int = 3
) -> list | None:
    """Generate a random list that may be null, be empty or contain nulls."""
    items = [
        make_item() if rng.random() < 0.85 else None
        for _ in range(rng.randint(0, max_size))
    ]
    return items if rng.random() < 0.9 else None


def _generate_export(rng: random.Random) -> list[dict]:
    lines = []
    for delivery_id, (month, invoice_ids, count) in [
        *enumerate(DELIVERIES, start=1),
        (99, ("2024-01", ["1"], 5)),
    ]:
        delivery_lines = [
            {
                "delivery_id": delivery_id,
                "invoice_id": rng.choice(invoice_ids),
                **_generate_line(rng, month),
            }
            for _ in range(count)
        ]
        lines += delivery_lines + rng.choices(delivery_lines, k=count // 10)
    for row in lines:
        if row["delivery_id"] == 1:
            row.update(tag_project=None, resource_id=rng.choice([None, "never-tagged"]))
    for day in range(55):
        start = str(datetime(2024, 1, 1) + timedelta(days=day))
        cost = rng.choice(["1", "2", "3", "4", "2", "3", "9", "50"])
        base_line = {
            "delivery_id": 7,
            "record_type": "LineItem",
            "tag_project": "steady",
        }
        lines.append({**base_line, "usage_start": start, "unblended_cost": cost})
    line_ids = rng.sample(range(-100, 10**6), len(lines))
    return [{**row, "line_id": line_id} for row, line_id in zip(lines, line_ids)]


def _generate_line(rng: random.Random, month: str) -> dict:
    # Covers the North American DST gap at 02:00 on 2024-03-10.
    start = datetime.fromisoformat(f"{month}-10") + timedelta(
        days=rng.choice([0, 0, 0, 1, -9, 8, 17, -12]),
        minutes=30 * rng.randint(-3, 8),
        microseconds=rng.choice([0, 0, 1]),
    )
    end = start + timedelta(hours=rng.choice([1, 1, 24, 60, 0, -1]))
    row = _draw(
        rng,
        payer_account_id=["0001", "0002", "", None],
        linked_account_id=[*ACCOUNTS, *ACCOUNTS, "", None],
        record_type=["LineItem"] * 16
        + ["Rounding", "Rounding", "AccountTotal", "InvoiceTotal", "lineitem", None],
        record_id=[*map(str, range(40)), "", None, "nan"],
        product_name=[
            *SHORT_NAMES,
            EC2_PRODUCT,
            EC2_PRODUCT,
            "Support",
            "VAT",
            "",
            None,
        ],
        usage_type=USAGE_TYPES,
        item_description=[
            *DESCRIPTIONS,
            *(SPECIAL_DESCRIPTIONS.values() if month != "2024-03" else ()),
        ],
        reserved_instance=["Y", "N", "y", None],
        usage_start=[str(start)] * 60 + BAD_TIMES,
        usage_end=[str(end)] * 60 + BAD_TIMES,
        usage_quantity=AMOUNTS * 8 + BAD_AMOUNTS,
        blended_rate=AMOUNTS * 8 + BAD_AMOUNTS,
        unblended_cost=AMOUNTS * 8 + BAD_AMOUNTS,
        resource_id=[
            *VOLUMES,
            *INSTANCES,
            "alloc-1",
            "alloc-2",
            "x:loadbalancer/lb-1",
            "lb-2",
            "",
            *[None] * 8,
        ],
        tag_project=PROJECTS + MISSING_PROJECT_VALUES * 6,
        tag_name=["orchard-web-1", "n/a", " ", "", None],
    )
    usage_selector = rng.random()
    if usage_selector < 0.3:
        row |= _draw(
            rng,
            product_name=[EC2_PRODUCT],
            usage_type=[f"BoxUsage:{name}" for name in TYPES],
        )
        row |= _draw(rng, resource_id=[*INSTANCES[:5], "i-unlisted", None])
    elif usage_selector < 0.45:
        prefixes = ("arn:", "arn:", "", "x:instance/")
        monitored_ids = [
            f"{prefix}instance/{name}" for prefix in prefixes for name in INSTANCES[:6]
        ]
        row |= _draw(
            rng,
            product_name=[EC2_PRODUCT],
            usage_type=["CW:MetricMonitorUsage"],
            resource_id=monitored_ids,
        )
    return row


def _generate_store_listing() -> list[dict]:
    keys = [
        *[
            "exports/a-2023-12-2024-02.csv.zip",
            "exports/a-2024-03.csv.zip",
            "exports/b-2024-03.csv.zip",
        ],
        *[
            "exports/old/a-2024-04.csv.zip",
            "raw/raw-2023-11.csv",
            "raw/raw-2023-13.csv",
            "raw/raw-2023-10.csv\n",
        ],
        *[
            "calc/calc-2023-12.csv",
            "calc/estimated-2023-12.csv",
            "calc/estimated-2024-03.csv",
            "calc/",
        ],
        *[
            "calc/Calc-2024-03.csv",
            "trac/trac-2024-01.csv",
            "tags/cost_tags-2024-01.csv",
            "raw/raw-2024-01xcsv",
        ],
    ]
    return [
        {"object_key": key, "size_bytes": len(key), "modified_at": datetime(2024, 5, 1)}
        for key in keys
    ]


def _generate_fleet(rng: random.Random) -> dict[str, list[dict]]:
    timestamps = [
        None,
        *(
            datetime(2024, 3, 9, 23) + timedelta(minutes=n, microseconds=n % 7)
            for n in (0, 90, 210, 9000)
        ),
    ]
    ports = [None, -1, 0, 22, 80, 81, 400, 433, 443, 8080, 65535]

    def make_tags() -> list | None:
        keys = ["Project", "Project", "Name", "project", None]
        values = [*PROJECTS[:3], "", None]
        return _random_nullable_list(
            rng, lambda: _draw(rng, tag_key=keys, tag_value=values)
        )

    def make_group_ref() -> dict:
        return _draw(
            rng, group_name=["default", "web", None], group_id=[*GROUPS[:16], None]
        )

    def make_instance_ref() -> dict:
        return _draw(rng, instance_id=[*INSTANCES, "i-unlisted", None])

    def make_instance() -> dict:
        associations = [
            None,
            *({"public_ip": address} for address in [*ADDRESSES, "", None]),
        ]
        return make_instance_ref() | _draw(
            rng,
            instance_type=[*TYPES, None],
            platform=["windows", "Windows", None],
            instance_state=[
                None,
                *(
                    {"state_name": state}
                    for state in ["running"] * 3 + ["stopped"] * 2 + [None]
                ),
            ],
            launch_time=timestamps,
            tags=[make_tags()],
            security_groups=[_random_nullable_list(rng, make_group_ref, 4)],
            network_interfaces=[
                _random_nullable_list(rng, lambda: _draw(rng, association=associations))
            ],
        )

    def make_ingress_rule() -> dict:
        return _draw(
            rng,
            ip_protocol=["tcp", "tcp", "udp", "-1", None],
            from_port=ports,
            to_port=ports,
            cidrs=[
                ["0.0.0.0/0", None],
                ["0.0.0.0/0"],
                ["10.0.0.0/8"],
                [None],
                [],
                None,
            ],
            source_group_ids=[
                _random_nullable_list(rng, lambda: rng.choice(GROUPS), 6)
            ],
        )

    def make_listener() -> dict:
        return {
            "listener": rng.choice([None, *({"balancer_port": port} for port in ports)])
        }

    def make_listing(id_column: str, ids: list[str], make_fields) -> list[dict]:
        rows = [
            {
                id_column: item,
                "account_id": rng.choice(ACCOUNTS[:1] + ACCOUNTS),
                **make_fields(),
            }
            for item in ids
        ]
        return rows + rng.choices(rows, k=4)

    return {
        "instance_listing": make_listing(
            "launch_id",
            [f"r-{n}" for n in range(24)],
            lambda: {"instances": _random_nullable_list(rng, make_instance, 6)},
        ),
        "security_group_listing": make_listing(
            "group_id",
            GROUPS[2:],
            lambda: {
                "ip_permissions": _random_nullable_list(rng, make_ingress_rule, 4)
            },
        ),
        "address_listing": make_listing(
            "public_ip",
            ADDRESSES,
            lambda: _draw(
                rng,
                allocation_id=["alloc-1", "alloc-2", None],
                instance_id=["i-1", "", "Null", None, None],
            ),
        ),
        "balancer_listing": make_listing(
            "balancer_name",
            [f"lb-{n}" for n in range(12)],
            lambda: {
                "listeners": _random_nullable_list(rng, make_listener),
                "instances": _random_nullable_list(rng, make_instance_ref, 4),
            },
        ),
        "reservation_listing": make_listing(
            "reservation_id",
            [f"res-{n}" for n in range(60)],
            lambda: _draw(
                rng,
                product_description=["Linux/UNIX", "Windows", "Linux/UNIX (VPC)", None],
                instance_type=[*TYPES, "c9.small", None],
                reservation_state=[
                    "active",
                    "active",
                    "retired",
                    "payment-failed",
                    None,
                ],
                instance_count=[1, 2, 5, -1, None],
                start_time=[*timestamps, datetime(2001, 1, 1)],
                end_time=[*timestamps, datetime(9999, 1, 1)],
            ),
        ),
        "volume_listing": make_listing(
            "volume_id",
            [*VOLUMES, "i-1"],
            lambda: {
                "attachments": _random_nullable_list(rng, make_instance_ref),
                "tags": make_tags(),
            },
        ),
    }

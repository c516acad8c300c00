"""Explicit schemas for the input tables, so no job has to sample its input for schema inference."""

from costloom.layout import EXPORT_COLUMNS

_TAGS = "array<struct<tag_key: string, tag_value: string>>"

BILLING_TABLES = {
    "billing_export": "line_id bigint, delivery_id bigint, "
    + ", ".join(f"{column} string" for column in EXPORT_COLUMNS),
    "export_deliveries": """
        delivery_id bigint, object_key string, billing_period date,
        created_at timestamp_ntz, arrived_at timestamp_ntz, header_names array<string>""",
    "export_archives": "archive_id bigint, object_key string, modified_at timestamp_ntz, zip_bytes binary",
    "store_listing": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "cost_centre_map": "entry_no bigint, project string, project_group string, cost_division string",
    "resource_overrides": "entry_no bigint, resource_id string, project string",
}

# The first column of each listing is the item's key within its account.
FLEET_LISTINGS = {
    "instance_listing": f"""
        launch_id string, account_id string,
        instances array<struct<
            instance_id: string, instance_type: string, platform: string,
            instance_state: struct<state_name: string>, launch_time: timestamp_ntz,
            availability_zone: string, tags: {_TAGS},
            security_groups: array<struct<group_name: string, group_id: string>>,
            network_interfaces: array<struct<private_ip: string, association: struct<public_ip: string>>>
        >>""",
    "security_group_listing": """
        group_id string, account_id string, group_name string,
        ip_permissions array<struct<
            ip_protocol: string, from_port: int, to_port: int,
            cidrs: array<string>, source_group_ids: array<string>
        >>""",
    "address_listing": "public_ip string, account_id string, allocation_id string, instance_id string",
    "balancer_listing": """
        balancer_name string, account_id string,
        listeners array<struct<listener: struct<protocol: string, balancer_port: int, instance_port: int>>>,
        instances array<struct<instance_id: string>>""",
    "reservation_listing": """
        reservation_id string, account_id string, product_description string, instance_type string,
        reservation_state string, instance_count int, start_time timestamp_ntz, end_time timestamp_ntz""",
    "volume_listing": f"""
        volume_id string, account_id string, volume_type string, size_gb int, create_time timestamp_ntz,
        attachments array<struct<instance_id: string, device: string>>, tags {_TAGS}""",
}

INPUT_TABLES = BILLING_TABLES | FLEET_LISTINGS

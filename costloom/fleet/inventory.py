"""Flatten the nested fleet listings. Paginated results overlap, so records are also deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costloom.functions.lists import first_non_null, last_non_null, get_tag_value

INSTANCE_KEY = ("account_id", "instance_id")
RUNNING = "running"

# The audit has always checked port 433 rather than 443, so it misses HTTPS by default. Pass 443 to override.
SECURE_PORT = 433
HTTP_PORTS = (80, 8080)


def deduplicate_instances(instance_listing: DataFrame) -> DataFrame:
    """Return one row per instance, keeping the first occurrence by launch id and array position.

    `project`, `instance_name` and `public_ip` are null when not set on the instance.
    """
    instance = F.col("item")
    exploded = instance_listing.select(
        "account_id", "launch_id", F.posexplode("instances").alias("position", "item")
    )
    derived_cols = {
        "instance_type": instance["instance_type"],
        "state_name": instance["instance_state"]["state_name"],
        "platform": F.when(instance["platform"] == "windows", "Windows").otherwise(
            "Linux/UNIX"
        ),
        "project": get_tag_value(instance["tags"], "Project"),
        "instance_name": get_tag_value(instance["tags"], "Name"),
        "public_ip": first_non_null(
            instance["network_interfaces"]["association"]["public_ip"]
        ),
        "security_groups": F.array_compact(instance["security_groups"]),
    }
    # Aggregate each column separately so that Spark can prune those the caller does not use.
    sort_key = F.struct("launch_id", "position")
    return (
        exploded.where(instance["instance_id"].isNotNull())
        .groupBy("account_id", instance["instance_id"].alias("instance_id"))
        .agg(
            *[
                F.min_by(expr, sort_key).alias(name)
                for name, expr in derived_cols.items()
            ]
        )
    )


def explode_security_groups(instances: DataFrame) -> DataFrame:
    """Return one row per instance and security group, filling null tags and public IPs with empty strings."""
    fill_cols = ["project", "instance_name", "public_ip"]
    return instances.fillna("", fill_cols).select(
        *INSTANCE_KEY, "state_name", *fill_cols, F.inline("security_groups")
    )


def covers_port(rule: Column, port: Column | int) -> Column:
    return (rule["from_port"] <= port) & (rule["to_port"] >= port)


def classify_security_group_ports(
    security_group_listing: DataFrame,
    secure_port: int = SECURE_PORT,
    any_rule: bool = False,
) -> DataFrame:
    """Derive a `port_class` for each security group from its inbound rules.

    The first rule with a null port ("all") or covering port 80 ("80") takes precedence. If none matches, the class is
    the secure port when the last rule (or any rule, if `any_rule` is set) covers it, and an empty string otherwise.
    """

    def classify_rule(rule: Column) -> Column:
        return F.when(
            rule["from_port"].isNull() | rule["to_port"].isNull(), "all"
        ).when(covers_port(rule, 80), "80")

    rules = F.array_compact("ip_permissions")
    if any_rule:
        has_secure_port = F.exists(rules, lambda rule: covers_port(rule, secure_port))
    else:
        has_secure_port = covers_port(last_non_null(rules), secure_port)
    port_class = F.coalesce(
        first_non_null(F.transform(rules, classify_rule)),
        F.when(has_secure_port, str(secure_port)),
        F.lit(""),
    )
    return security_group_listing.select(
        "group_id", "account_id", port_class.alias("port_class")
    ).distinct()


def explode_balancer_members(
    balancer_listing: DataFrame, secure_port: int = SECURE_PORT
) -> DataFrame:
    """One row per load balancer and member, with the `web_flag` "web" if it listens on a web port."""
    is_web = F.arrays_overlap(
        "listeners.listener.balancer_port", F.lit([*HTTP_PORTS, secure_port])
    )
    balancers = balancer_listing.select(
        "account_id",
        "balancer_name",
        F.array_compact("instances.instance_id").alias("members"),
        F.when(is_web, "web").otherwise("").alias("web_flag"),
    ).distinct()
    return balancers.select(
        "account_id",
        "balancer_name",
        F.explode("members").alias("instance_id"),
        "web_flag",
    )


def deduplicate_addresses(address_listing: DataFrame) -> DataFrame:
    """Return one row per Elastic IP. `instance_id` is the string "Null" if no instance is associated with it."""
    return address_listing.distinct().fillna({"instance_id": "Null"})


def deduplicate_reservations(reservation_listing: DataFrame) -> DataFrame:
    return reservation_listing.distinct()


def deduplicate_volumes(volume_listing: DataFrame) -> DataFrame:
    """Return one row per volume, with its `project` tag and the `instance_id` of its first attachment."""
    attachment = first_non_null("attachments")
    derived_cols = {
        "project": get_tag_value("tags", "Project"),
        "is_attached": attachment.isNotNull(),
        "instance_id": attachment["instance_id"],
    }
    return (
        volume_listing.withColumns(derived_cols).drop("attachments", "tags").distinct()
    )

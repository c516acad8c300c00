"""Internet exposure audits and grouping of instances into application stacks."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize
from costloom.fleet import inventory
from costloom.fleet.inventory import INSTANCE_KEY
from costloom.fleet.listings import read_instances
from costloom.functions.cells import blank_to_null
from costloom.operators.graph import (
    connected_components,
    build_star_edges,
    shortest_hops,
)
from costloom.operators.lookup import Lookup
from costloom.session import run_concurrently
from costloom.sources.csv_files import write_report
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table

# SSH, HTTP, HTTPS, MySQL and RDP.
MONITORED_PORTS = (22, 80, 443, 3306, 3389)

GROUP_KEY = ("account_id", "group_id")


def _is_open_to_internet(rule: Column) -> Column:
    return F.array_contains(rule["cidrs"], "0.0.0.0/0")


def build_exposure_report(
    instances: DataFrame, groups: DataFrame, balancers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """One row per instance, security group and load balancer, with the port class and the fixed address."""
    port_class_lookup, address_lookup, balancer_lookup = run_concurrently(
        instances.sparkSession,
        lambda: Lookup(groups, GROUP_KEY),
        lambda: Lookup(addresses.drop("instance_id"), ["account_id", "public_ip"]),
        lambda: Lookup(balancers.drop("web_flag"), INSTANCE_KEY),
    )
    enriched = port_class_lookup.attach(instances, spread_by="instance_id")
    enriched = address_lookup.attach(enriched, spread_by="instance_id")
    enriched = balancer_lookup.attach(enriched, spread_by="group_id")
    return enriched.select(
        *instances.drop("group_id").columns,
        "port_class",
        "balancer_name",
        "allocation_id",
    )


def fleet_exposure_audit(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    secure_port: int = inventory.SECURE_PORT,
) -> DataFrame:
    """Report each instance's security groups, port class, load balancers and fixed address, for all accounts.

    The report and the four flat lists behind it each replace a table, and are written as CSV per account.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = f"{storage_root(spark, root)}/exposure"

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = store_table(df, f"{output_dir}/{name}")
        write_report(table, f"{output_dir}/{name}_csv", per=["account_id"])
        return table

    flattened_dfs = {
        "instances": inventory.explode_security_groups(read_instances(inputs)),
        "groups": inventory.classify_security_group_ports(
            inputs.table("security_group_listing"), secure_port
        ),
        "balancers": inventory.explode_balancer_members(
            inputs.table("balancer_listing"), secure_port
        ),
        "addresses": inventory.deduplicate_addresses(inputs.table("address_listing")),
    }
    published_dfs = run_concurrently(
        spark, *[partial(publish, name, df) for name, df in flattened_dfs.items()]
    )
    return publish("report", build_exposure_report(*published_dfs))


def world_open_instances(
    spark: SparkSession, data_dir: str, ports: Collection[int] = MONITORED_PORTS
) -> DataFrame:
    """Find running instances with a public IP whose remote access, web or database ports are open to 0.0.0.0/0."""
    inputs = Inputs(spark, data_dir)

    def exposes_port(rule: Column, port: Column) -> Column:
        protocol = rule["ip_protocol"]
        return _is_open_to_internet(rule) & (
            (protocol == "-1") | (protocol == "tcp") & inventory.covers_port(rule, port)
        )

    open_ports = F.filter(
        F.lit(sorted(ports)),
        lambda port: F.exists("ip_permissions", lambda rule: exposes_port(rule, port)),
    )
    groups = inputs.table("security_group_listing").select(
        *GROUP_KEY, open_ports.alias("ports")
    )
    open_ports_lookup = Lookup(groups.where(F.size("ports") > 0).distinct(), GROUP_KEY)
    public_instances = inventory.explode_security_groups(read_instances(inputs)).where(
        (F.col("state_name") == inventory.RUNNING) & (F.col("public_ip") != "")
    )
    return (
        open_ports_lookup.attach(public_instances, spread_by="instance_id")
        .withColumn("port", F.explode("ports"))
        .groupBy(*INSTANCE_KEY, "port", "public_ip", "project")
        .agg(F.count_distinct("group_id").alias("group_count"))
    )


def security_group_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security group's hop count from the internet via group-to-group inbound rules.

    An attacker in a public group can move laterally to any group that allows traffic from it. `entry_group_id` is
    the start of the shortest such path, and `instance_count` is the number of instances in the target group.
    """
    inputs = Inputs(spark, data_dir)
    listing = inputs.table("security_group_listing")
    # The node key includes the account, so a rule that references another account's group is never traversed.
    node = F.struct(*GROUP_KEY)
    source_group_id = F.explode(
        F.flatten(F.array_compact("ip_permissions.source_group_ids"))
    )
    rules = listing.select(
        node.alias("target"), "account_id", source_group_id.alias("group_id")
    )
    public_groups = listing.where(
        F.exists("ip_permissions", _is_open_to_internet)
    ).select(node.alias("node"))
    reachable = shortest_hops(
        rules.select(node.alias("source"), "target").distinct(),
        public_groups.distinct(),
    )

    paths = reachable.select(
        "node.*", "hops", F.col("origin.group_id").alias("entry_group_id")
    )
    memberships = read_instances(inputs).select(
        "account_id",
        F.explode(F.array_distinct("security_groups.group_id")).alias("group_id"),
    )
    group_sizes = memberships.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("instance_count")
    )
    groups = listing.select(*GROUP_KEY).distinct()
    report = groups.join(paths, list(GROUP_KEY), "left").join(
        group_sizes, list(GROUP_KEY), "left"
    )
    instance_count = F.coalesce("instance_count", F.lit(0)).alias("instance_count")
    return report.select(
        "group_id", "account_id", "hops", "entry_group_id", instance_count
    )


def fleet_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instances grouped into application stacks by shared load balancers and security groups.

    An account's stock group is shared by unrelated instances and links nothing. `stack_project` is the
    stack's commonest project, and so the likely owner of its untagged instances.
    """
    inputs = Inputs(spark, data_dir)
    node = F.struct(*INSTANCE_KEY).alias("node")
    custom_groups = F.filter(
        "security_groups", lambda group: ~group["group_name"].eqNullSafe("default")
    )["group_id"]
    instances = materialize(
        read_instances(inputs).select(
            *INSTANCE_KEY,
            node,
            blank_to_null("project").alias("project"),
            F.array_compact(custom_groups).alias("groups"),
        )
    )
    group_members = instances.select(
        node,
        "account_id",
        F.lit("group").alias("kind"),
        F.explode("groups").alias("name"),
    )
    balancer_members = (
        inventory.explode_balancer_members(inputs.table("balancer_listing"))
        .join(instances, list(INSTANCE_KEY), "left_semi")
        .select(
            node,
            "account_id",
            F.lit("balancer").alias("kind"),
            F.col("balancer_name").alias("name"),
        )
    )
    edges = build_star_edges(
        group_members.unionByName(balancer_members),
        ["name", "kind", "account_id"],
        "node",
    )
    members = instances.join(connected_components(edges), "node", "left")
    members = materialize(
        members.select(
            *INSTANCE_KEY, "project", F.coalesce("component", "node").alias("stack")
        )
    )

    project_counts = members.groupBy("stack", "project").agg(
        F.count("*").alias("votes"), F.min("instance_id").alias("least")
    )
    project_sort_key = F.when(
        F.isnotnull("project"), F.struct(-F.col("votes"), "project")
    )
    stacks = project_counts.groupBy("stack").agg(
        F.min("least").alias("stack_id"),
        F.sum("votes").alias("stack_size"),
        F.min_by("project", project_sort_key).alias("stack_project"),
    )
    enriched = Lookup(stacks, ["stack"]).attach(members, spread_by="instance_id")
    return enriched.select(
        *INSTANCE_KEY, "stack_id", "stack_size", "project", "stack_project"
    )

"""Jobs that flatten the fleet listings of all accounts and load them into inventory tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import create_scratch_dir
from costloom.fleet import inventory
from costloom.functions.lists import count_non_null
from costloom.session import run_concurrently
from costloom.sources.inputs import Inputs
from costloom.sources.inventory_json import (
    read_listing_documents,
    write_listing_documents,
)
from costloom.sources.schemas import FLEET_LISTINGS
from costloom.sources.stored import storage_root, store_table

# The primary nested array column of each listing that has one.
_NESTED_ARRAY_COLUMNS = {
    "instance_listing": "instances",
    "security_group_listing": "ip_permissions",
    "balancer_listing": "instances",
    "volume_listing": "attachments",
}


def read_instances(inputs: Inputs) -> DataFrame:
    return inventory.deduplicate_instances(inputs.table("instance_listing"))


def read_volumes(inputs: Inputs) -> DataFrame:
    return inventory.deduplicate_volumes(inputs.table("volume_listing"))


def instance_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instance with its type, state and platform."""
    instances = read_instances(Inputs(spark, data_dir))
    return instances.select(
        *inventory.INSTANCE_KEY, "instance_type", "state_name", "platform"
    )


def flatten_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance and security group, with the instance's tags and public IP."""
    return inventory.explode_security_groups(read_instances(Inputs(spark, data_dir)))


def security_group_exposure(
    spark: SparkSession,
    data_dir: str,
    secure_port: int = inventory.SECURE_PORT,
    any_rule: bool = False,
) -> DataFrame:
    """Derive each security group's port class from its inbound rules: all, 80, the secure port, or empty."""
    return inventory.classify_security_group_ports(
        Inputs(spark, data_dir).table("security_group_listing"), secure_port, any_rule
    )


def flatten_load_balancers(
    spark: SparkSession, data_dir: str, secure_port: int = inventory.SECURE_PORT
) -> DataFrame:
    """One row per load balancer and member instance, flagging the balancers that serve the web."""
    return inventory.explode_balancer_members(
        Inputs(spark, data_dir).table("balancer_listing"), secure_port
    )


def flatten_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Elastic IP with its associated instance."""
    return inventory.deduplicate_addresses(
        Inputs(spark, data_dir).table("address_listing")
    )


def flatten_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation with its platform, type, state, count and term."""
    return inventory.deduplicate_reservations(
        Inputs(spark, data_dir).table("reservation_listing")
    )


def flatten_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each volume with its size, project tag and attached instance."""
    return read_volumes(Inputs(spark, data_dir))


def unattached_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes that incur charges but are not attached to any instance."""
    return (
        flatten_volumes(spark, data_dir)
        .where(~F.col("is_attached"))
        .drop("is_attached", "instance_id")
    )


def load_inventory_json(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    json_folder: str | None = None,
) -> DataFrame:
    """Load the saved JSON listings of all accounts into one table per listing type and return the loaded items.

    If `json_folder` is omitted, the input listing tables are first exported as JSON to a scratch directory.
    """
    root = storage_root(spark, root)
    if json_folder is None:
        inputs, json_folder = (
            Inputs(spark, data_dir),
            f"{create_scratch_dir(spark)}/listings",
        )
        write_listing_documents(
            {name: inputs.table(name) for name in FLEET_LISTINGS}, json_folder
        )

    def load_listing(name: str) -> DataFrame:
        table = store_table(
            read_listing_documents(spark, json_folder, name),
            f"{root}/inventory/{name}.parquet",
        )
        child_count = (
            count_non_null(_NESTED_ARRAY_COLUMNS[name])
            if name in _NESTED_ARRAY_COLUMNS
            else F.lit(0)
        )
        item_id = F.col(table.columns[0]).alias("item_id")
        return table.select(
            F.lit(name).alias("listing"),
            "account_id",
            item_id,
            child_count.alias("child_count"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *[partial(load_listing, name) for name in FLEET_LISTINGS]
        ),
    )

"""Read fleet listings from the provider's JSON API responses in `<folder>/account_id=<account>/<any file>`.

Each file holds one response, which may span multiple lines. Its top-level key identifies the listing type.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from costloom.files import materialize
from costloom.sources.schemas import FLEET_LISTINGS

# Top-level response key for each listing type.
RESPONSE_KEYS = {
    "instance_listing": "Reservations",
    "security_group_listing": "SecurityGroups",
    "address_listing": "Addresses",
    "balancer_listing": "LoadBalancerDescriptions",
    "reservation_listing": "ReservedInstances",
    "volume_listing": "Volumes",
}

# Overrides for provider field names that are not just the PascalCase form of our column names.
_FIELD_NAMES = {
    "launch_id": "ReservationId",
    "instance_state": "State",
    "state_name": "Name",
    "tag_key": "Key",
    "tag_value": "Value",
    "private_ip": "PrivateIpAddress",
    "balancer_name": "LoadBalancerName",
    "listeners": "ListenerDescriptions",
    "balancer_port": "LoadBalancerPort",
    "reservation_id": "ReservedInstancesId",
    "reservation_state": "State",
    "start_time": "Start",
    "end_time": "End",
    "size_gb": "Size",
}


def item_type(listing: str) -> StructType:
    """Return a listing's row schema without `account_id`, which is not part of the response body."""
    return StructType(
        [
            field
            for field in StructType.fromDDL(FLEET_LISTINGS[listing])
            if field.name != "account_id"
        ]
    )


def to_response_type(data_type: DataType) -> DataType:
    """Map a type to the provider's field names. Timestamps become strings because they may have a UTC suffix."""
    match data_type:
        case StructType():
            names = [
                _FIELD_NAMES.get(name, name.title().replace("_", ""))
                for name in data_type.names
            ]
            return StructType(
                [
                    StructField(name, to_response_type(f.dataType))
                    for name, f in zip(names, data_type)
                ]
            )
        case ArrayType():
            return ArrayType(to_response_type(data_type.elementType))
        case TimestampNTZType():
            return StringType()
    return data_type


def read_responses(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the six fleet listings without deduplicating them.

    Unknown fields are ignored, missing fields are null, and malformed JSON raises an error.
    """
    array_types = {listing: ArrayType(item_type(listing)) for listing in RESPONSE_KEYS}
    schema = StructType(
        [
            StructField(key, to_response_type(array_types[listing]))
            for listing, key in RESPONSE_KEYS.items()
        ]
    )
    # Declare the partition column as a string to preserve leading zeros in account IDs.
    parsed_df = materialize(
        spark.read.json(
            folder, schema.add("account_id", "string"), multiLine=True, mode="FAILFAST"
        )
    )
    account_id = F.coalesce("account_id", F.lit("")).alias("account_id")
    return {
        listing: parsed_df.select(
            account_id,
            F.inline(F.array_compact(F.col(key).try_cast(array_types[listing]))),
        )
        for listing, key in RESPONSE_KEYS.items()
    }

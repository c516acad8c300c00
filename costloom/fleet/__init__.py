"""Fleet inventory audits and reconciliation against billing data."""

from costloom.fleet.audit import audit_responses
from costloom.fleet.capacity import (
    reservation_coverage,
    reservation_expiry_outlook,
    size_flexible_coverage,
)
from costloom.fleet.costs import (
    billed_inventory_mismatch,
    idle_resource_cost,
    instance_full_cost,
)
from costloom.fleet.listings import (
    flatten_addresses,
    flatten_instances,
    flatten_load_balancers,
    flatten_reservations,
    flatten_volumes,
    instance_platforms,
    load_inventory_json,
    security_group_exposure,
    unattached_volumes,
)
from costloom.fleet.network import (
    fleet_exposure_audit,
    fleet_stacks,
    security_group_reachability,
    world_open_instances,
)

__all__ = [
    "audit_responses",
    "billed_inventory_mismatch",
    "flatten_addresses",
    "flatten_instances",
    "flatten_load_balancers",
    "flatten_reservations",
    "flatten_volumes",
    "fleet_exposure_audit",
    "fleet_stacks",
    "idle_resource_cost",
    "instance_full_cost",
    "instance_platforms",
    "load_inventory_json",
    "reservation_coverage",
    "reservation_expiry_outlook",
    "security_group_exposure",
    "security_group_reachability",
    "size_flexible_coverage",
    "unattached_volumes",
    "world_open_instances",
]

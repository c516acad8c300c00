"""Billing reports. Each job takes a SparkSession and the directory of the input tables."""

from costloom.reports.changes import (
    account_total_reconciliation,
    cost_change_drivers,
    daily_cost_spikes,
    price_volume_variance,
    restatement_diff,
)
from costloom.reports.closing import estimate_accuracy, out_of_period_charges
from costloom.reports.lines import (
    allocate_untagged_cost,
    amortize_pool_cost,
    classify_instance_type,
    classify_platform,
    inherit_monitoring_project,
    label_special_charges,
    normalize_usage,
    record_hash_key,
    usage_epoch_seconds,
)
from costloom.reports.project_names import (
    project_alias_clusters,
    union_cost_tags,
    unmapped_project_suggestions,
)
from costloom.reports.reservations import (
    pool_effective_rates,
    reservation_hourly_utilization,
    reservation_purchase_advice,
)
from costloom.reports.sketches import (
    approx_active_resources,
    approx_heavy_resources,
    approx_resource_cost_quantiles,
)
from costloom.reports.statements import (
    bill_period,
    daily_prorated_cost,
    division_cost_rollup,
    month_end_projection,
    project_month_over_month,
)
from costloom.reports.tagging import (
    force_product_project,
    override_cost_shift,
    resource_project_history,
    tag_repair_coverage,
    top_untagged_resources,
    untagged_uplift_rate,
)

__all__ = [
    "account_total_reconciliation",
    "allocate_untagged_cost",
    "amortize_pool_cost",
    "approx_active_resources",
    "approx_heavy_resources",
    "approx_resource_cost_quantiles",
    "bill_period",
    "classify_instance_type",
    "classify_platform",
    "cost_change_drivers",
    "daily_cost_spikes",
    "daily_prorated_cost",
    "division_cost_rollup",
    "estimate_accuracy",
    "force_product_project",
    "inherit_monitoring_project",
    "label_special_charges",
    "month_end_projection",
    "normalize_usage",
    "out_of_period_charges",
    "override_cost_shift",
    "pool_effective_rates",
    "price_volume_variance",
    "project_alias_clusters",
    "project_month_over_month",
    "record_hash_key",
    "reservation_hourly_utilization",
    "reservation_purchase_advice",
    "resource_project_history",
    "restatement_diff",
    "tag_repair_coverage",
    "top_untagged_resources",
    "union_cost_tags",
    "unmapped_project_suggestions",
    "untagged_uplift_rate",
    "usage_epoch_seconds",
]

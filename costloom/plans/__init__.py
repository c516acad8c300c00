"""Jobs that persist their output: ingestion, chargeback stages, and history publishing."""

from costloom.plans.history import (
    freshness_marker,
    rebuild_history,
    refresh_latest_history,
)
from costloom.plans.ingest import (
    ingest_zipped_exports,
    legacy_uplift_extract,
    validate_export_lines,
)
from costloom.plans.schedule import (
    bill_manifest,
    pending_months,
    resolve_month_version,
    select_month_scope,
    superseded_estimates,
)
from costloom.plans.stages import (
    calculate_bill,
    month_cost_tags,
    normalize_bill,
    trace_projects,
)

__all__ = [
    "bill_manifest",
    "calculate_bill",
    "freshness_marker",
    "ingest_zipped_exports",
    "legacy_uplift_extract",
    "month_cost_tags",
    "normalize_bill",
    "pending_months",
    "rebuild_history",
    "resolve_month_version",
    "select_month_scope",
    "superseded_estimates",
    "trace_projects",
    "validate_export_lines",
]

"""Models trained on billing data. Every job is deterministic and persists its fitted model."""

from costloom.learning.anomalies import learn_unusual_resource_days
from costloom.learning.forecast import forecast_daily_cost
from costloom.learning.ownership import learn_untagged_projects
from costloom.learning.profiles import cluster_usage_profiles

__all__ = [
    "cluster_usage_profiles",
    "forecast_daily_cost",
    "learn_untagged_projects",
    "learn_unusual_resource_days",
]

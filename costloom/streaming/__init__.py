"""Streaming jobs. Each is a `StreamJob` for live feeds, with a function that replays stored tables through it."""

from costloom.streaming.intake import (
    stream_archive_ingest,
    stream_dedup_charges,
    stream_delivery_upsert,
)
from costloom.streaming.resources import (
    stream_instance_sessions,
    stream_monitoring_match,
    stream_resource_tag_state,
)
from costloom.streaming.spend import (
    stream_hourly_division_spend,
    stream_overspend_alerts,
)

__all__ = [
    "stream_archive_ingest",
    "stream_dedup_charges",
    "stream_delivery_upsert",
    "stream_hourly_division_spend",
    "stream_instance_sessions",
    "stream_monitoring_match",
    "stream_overspend_alerts",
    "stream_resource_tag_state",
]

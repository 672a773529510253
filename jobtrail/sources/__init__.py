"""Readers of the two broker feeds and of the stored state and dimension tables."""

from jobtrail.sources.feeds import (
    read_feed,
    read_job_events,
    read_log_chunks,
    split_valid,
    validate_event_feed,
    validate_log_chunks,
)
from jobtrail.sources.tables import Tables, read_table

__all__ = [
    "Tables",
    "read_feed",
    "read_job_events",
    "read_log_chunks",
    "read_table",
    "split_valid",
    "validate_event_feed",
    "validate_log_chunks",
]

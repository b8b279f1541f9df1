"""Readers for the landed tables and the raw poll responses."""
from revertscope.sources.tables import (
    read_rc_responses,
    read_recent_changes,
    read_response_files,
    read_revert_events,
    read_table,
)

__all__ = [
    "read_rc_responses",
    "read_recent_changes",
    "read_response_files",
    "read_revert_events",
    "read_table",
]

"""Readers and loaders: monitored tables, the export feed, shared folders."""

from .export_feed import ingest_export, read_quarantine, read_typed, write_ingest
from .tables import (
    load_targets,
    read_ad_spend,
    read_audit_log,
    read_monitor_targets,
    read_spend_export,
    read_table,
    spec_from_target,
)
from .workspace import new_run_dir, shared_dir

__all__ = [
    "ingest_export",
    "load_targets",
    "new_run_dir",
    "read_ad_spend",
    "read_audit_log",
    "read_monitor_targets",
    "read_quarantine",
    "read_spend_export",
    "read_table",
    "read_typed",
    "shared_dir",
    "spec_from_target",
    "write_ingest",
]

"""Extract readers, sinks and shared storage locations."""

from crashlens.sources.extracts import (
    EXTRACT_COLUMNS,
    EXTRACT_KEYS,
    EXTRACT_NAMES,
    MissingColumnError,
    conform,
    extract_path,
    extract_schema,
    load_crash_tables,
    load_summary,
    read_csv,
    read_extract,
)
from crashlens.sources.storage import job_dir, shared_root, write_json, write_result, write_table

__all__ = [
    "EXTRACT_COLUMNS",
    "EXTRACT_KEYS",
    "EXTRACT_NAMES",
    "MissingColumnError",
    "conform",
    "extract_path",
    "extract_schema",
    "job_dir",
    "load_crash_tables",
    "load_summary",
    "read_csv",
    "read_extract",
    "shared_root",
    "write_json",
    "write_result",
    "write_table",
]

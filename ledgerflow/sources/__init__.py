"""Readers: tables by name, landing-folder manifests, saved checkpoints and shared storage."""

from ledgerflow.sources.tables import read_table, stream_table
from ledgerflow.sources.storage import new_run_dir, shared_dir
from ledgerflow.sources.landing import (
    latest_file,
    loan_files,
    manifest,
    spend_files,
    with_load_key,
)
from ledgerflow.sources.checkpoint import read_watermark

__all__ = [
    "latest_file",
    "loan_files",
    "manifest",
    "new_run_dir",
    "read_table",
    "read_watermark",
    "shared_dir",
    "spend_files",
    "stream_table",
    "with_load_key",
]

"""Structured Streaming jobs: file-stream ingest, the change stream over an
append-only table, and the incremental monthly fact with its audit log."""

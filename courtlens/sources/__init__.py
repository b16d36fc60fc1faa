"""Readers and writers: declared-schema table scans, extracts and snapshots."""

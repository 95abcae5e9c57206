"""Readers and writers: declared-schema table scans, CSV export, report sinks."""

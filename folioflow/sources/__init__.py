"""Readers and writers: typed table scans, CSV exports, wide files, sinks."""

"""Readers and writers: stored tables, landed payloads, vendor files, CSV layouts."""

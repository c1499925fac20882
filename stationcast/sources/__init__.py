"""Readers and writers for input tables, archive responses, CSV exports and persisted results."""

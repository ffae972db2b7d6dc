"""Readers for the catalog and review tables, CSV exports, and result sinks."""

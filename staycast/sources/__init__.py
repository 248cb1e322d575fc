"""Readers and writers for input tables, CSV exports, shared storage and job output directories."""

"""Readers for tables with declared schemas, raw CSV files and zip archives, and writers for job outputs."""

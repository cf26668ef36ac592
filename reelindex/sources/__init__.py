"""Readers for Parquet tables, the live database, sync watermarks and bulk-load files."""

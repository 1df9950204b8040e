"""Batch and streaming readers for tables, message logs and CSV files."""

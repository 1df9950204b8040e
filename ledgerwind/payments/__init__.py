"""Routing of JSON payment messages to ledgers, with auditing, reconciliation and data quality checks."""

"""Readers for tables, landed files, relational databases and replayed streams."""

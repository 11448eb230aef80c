"""Readers for tables, files, topics and a user-defined data source."""

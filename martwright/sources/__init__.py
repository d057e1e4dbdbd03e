"""Readers and writers for raw extracts, CSV files, batch tables, bucketed tables and relational databases."""

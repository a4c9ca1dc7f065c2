"""Readers and parsers: tables, raw logs, JSON records, catalog and JDBC."""

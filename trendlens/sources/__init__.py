"""Readers and writers: landed tables, decoded records, catalog tables and CSV reports."""

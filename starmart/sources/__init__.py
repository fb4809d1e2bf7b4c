"""Readers and writers: raw tables, CSV files, stored tables and databases."""

"""Readers and writers: CSV folders, catalog tables and JDBC tables."""

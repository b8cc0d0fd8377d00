"""Readers and writers: typed tables, raw CSV feeds, CSV results and JDBC."""

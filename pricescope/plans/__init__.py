"""Whole jobs: each reads a folder of Parquet tables and runs operators on it."""

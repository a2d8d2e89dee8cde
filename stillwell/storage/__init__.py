"""Shared storage: scratch space and Parquet tables with atomic commits."""

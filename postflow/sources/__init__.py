"""Readers for the parquet tables and streams the jobs consume."""

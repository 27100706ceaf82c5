"""Readers and writers for the mart's sources and sinks: Parquet, CSV and relational databases."""

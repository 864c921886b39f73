"""Readers and writers for CSV files, databases, message topics and Parquet tables."""

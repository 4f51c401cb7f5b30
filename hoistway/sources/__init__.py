"""Readers and writers for Parquet tables, large CSV files and directories of small deliveries."""

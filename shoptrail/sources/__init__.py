"""Readers and writers for JSON Lines files, Parquet datasets, versioned tables and the catalog."""

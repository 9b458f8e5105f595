"""Readers and writers for the listing service, JSON Lines, Parquet tables and the catalog."""

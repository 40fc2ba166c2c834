"""Readers and writers for tables, CSV files, per-user lists and saved models."""

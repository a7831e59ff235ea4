"""Readers and writers for Parquet tables, CSV extracts, JSON documents and scratch space."""

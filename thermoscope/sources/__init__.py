"""Readers and ingest jobs that conform raw tables to the package schemas."""

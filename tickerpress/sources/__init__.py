"""Readers and writers for declared input tables, CSV files, vendor payloads and job outputs."""

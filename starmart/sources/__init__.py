"""Readers and writers for raw extracts, CSV files, landing data and stored tables."""

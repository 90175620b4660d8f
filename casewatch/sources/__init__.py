"""Readers and writers for yearly CSV files, ZIP archives, dimensions, stored tables and published CSV."""

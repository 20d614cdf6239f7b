"""Readers and writers for input tables, stored tables, pipe-delimited files and remote services."""

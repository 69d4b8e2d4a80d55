"""Readers for source tables and writers for results, reports and intermediate tables."""

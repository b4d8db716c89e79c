"""Readers and writers: raw tables, CSV files, warehouses and mergeable tables."""

"""Batch jobs that read files and write tables. Each is safe to rerun after an interruption."""

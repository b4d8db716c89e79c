"""Spark jobs that load, score and compare short-term rental markets."""

__version__ = "0.1.0"

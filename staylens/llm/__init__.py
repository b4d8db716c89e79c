"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Other columns are ignored unless an
operator documents otherwise, so their names never collide with its output columns.
"""

"""Operators that turn a raw text corpus into training data for language models.

A documents table has the columns ``doc_id`` and ``text``. Operators ignore other columns or pass them through,
regardless of their names. See ``README.md`` in this directory for a description of each operator.
"""

"""Operators that turn a corpus of documents into training data for language models.

A document table has a string column ``text`` and an integer column ``doc_id``. Both may contain
duplicates and nulls, and other columns may have any name.
"""

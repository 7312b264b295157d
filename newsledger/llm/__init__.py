"""Operators that turn a raw corpus into training data: filtering, deduplication, tokenization and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library imports this package.
"""

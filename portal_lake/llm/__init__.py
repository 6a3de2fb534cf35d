"""Operators that turn web pages and raw documents into a corpus for training language models.

A document table has a bigint ``doc_id`` and a string ``text``; null text is treated as empty. Words are
delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""

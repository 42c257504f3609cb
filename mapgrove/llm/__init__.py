"""Operators that turn a web crawl into training data for language models.

Documents are rows with ``doc_id`` (bigint) and ``text`` columns. Rows with the same ``doc_id`` are assumed to be exact
duplicates. Extra columns may have any name: an operator either passes them through unchanged or drops them.
"""

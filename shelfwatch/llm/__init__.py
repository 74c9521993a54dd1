"""Operators that turn a corpus of documents into training data for language models.

They take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the
library imports this package, so it and its dependencies can be left out of an installation.
"""

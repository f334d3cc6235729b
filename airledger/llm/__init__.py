"""Prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators take documents as a DataFrame
with ``doc_id`` and ``text``, and ignore or pass through any other column, regardless of its name.
"""

"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame of documents with at least ``doc_id`` and
``text`` and reads no other column unless it says so, so further columns never
clash with its own.  A null text counts as an empty one.
"""

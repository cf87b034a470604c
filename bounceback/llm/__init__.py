"""Transformations that prepare a text corpus for language model training.

Input documents are a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing
else in the library depends on this package.
"""

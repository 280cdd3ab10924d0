"""Prepare a text corpus for language-model training: extract, filter, deduplicate and pack.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. They read only the columns
they reference explicitly, so extra columns can have any name. Nothing else in the library depends
on this package.
"""

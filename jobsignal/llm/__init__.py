"""Operators that turn raw web text into language-model training data.

Each module holds one operator: quality scores, packing, language ids, token
counts, compressed token files, personal data, benchmark leaks, near-duplicate
vectors, near-duplicate texts and WARC archives. ``queries`` applies them to the
tables of a source folder.
"""

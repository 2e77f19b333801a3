"""Operators that prepare a text corpus for training language models.

Per-document operators are column functions, so they work on any DataFrame and preserve its other columns and
duplicate rows. Cross-document operators take a DataFrame with `doc_id` and `text`. Every row is treated as a
document, even if its id is null or duplicated.

Nothing else in the library imports this package.
"""

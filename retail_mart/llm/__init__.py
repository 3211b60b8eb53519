"""Preparing training text for language models: filtering, deduplication, mixing, scoring and packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where it needs it,
``source``) or pages, and returns a DataFrame; other columns are ignored, so clashing names do no
harm. A missing text counts as the empty text.
"""

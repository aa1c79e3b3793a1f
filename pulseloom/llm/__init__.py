"""Prepare text corpora for training language models: filter, deduplicate, mix and shard.

Operators read only their documented columns, usually ``doc_id`` and ``text``. Those that return
their input rows pass all other columns through unchanged, regardless of their names.
"""

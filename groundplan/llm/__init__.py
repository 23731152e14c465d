"""Operators that turn a text corpus into training data: filtering, deduplication, mixing, scoring and tokenising.

Input documents have a bigint ``doc_id`` and a string ``text``. All operators treat null text as empty and sort null
ids last. Reporting operators read only their documented columns; operators that filter or repeat documents pass every
column through unchanged, regardless of its name.
"""

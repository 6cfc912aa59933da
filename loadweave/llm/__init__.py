"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with at least ``doc_id`` and ``text``; ``queries`` applies them
to the tables in a data directory. Unless documented otherwise, edge cases are handled as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, regardless of length.
- A document is identified by its ``doc_id`` (which may be null) and its text. Duplicate rows count
  once towards any threshold, and all get the same result.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored or passed through unchanged, regardless of their names.
"""

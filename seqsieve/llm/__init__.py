"""Operators that turn a raw corpus into training data.

Documents have ``doc_id`` and ``text`` columns. A report returns one row per input row, with its id
and the report's own columns. A filter preserves the input columns, regardless of their names.
Each module's docstring describes how it handles nulls, empty text, ties and duplicate rows. Empty
input always produces empty output, and text is never truncated.
"""

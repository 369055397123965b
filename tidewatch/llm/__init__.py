"""Operators that turn a raw text corpus into training data.

Each module is one operator over a ``documents`` table (doc_id, text, lang,
source, n_chars) or a ``conversations`` table. Operators take and return
DataFrames, read only the columns they name, and leave the rest alone.
"""

"""Operators that prepare a document corpus for language model training.

Document operators take a DataFrame with ``doc_id`` and ``text``. They preserve all input rows,
including duplicates, and pass other columns through. A result column overwrites any input column
with the same name. Empty input produces an empty DataFrame.
"""

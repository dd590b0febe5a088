"""Prepare text for language model training: filter, deduplicate, redact, score, tokenize and pack it.

Operators take a DataFrame with a ``text`` column and, where documented, an integer ``doc_id`` column.
Annotation operators preserve all input rows and columns, but overwrite columns that share an output column's name.
Nothing else in the library imports this package.
"""

"""Operators that turn a document corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Reporting operators ignore
all other columns; operators that filter or transform documents pass them through.
"""

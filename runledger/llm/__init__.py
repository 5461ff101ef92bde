"""Operators that turn raw documents into training data for language models.

Each operator takes and returns DataFrames. Documents require the columns `doc_id` (an integer) and
`text`; other columns are ignored or passed through unchanged, regardless of name. In all operators,
null text is treated as empty, rows with a null id are dropped, and empty input yields no rows.
"""

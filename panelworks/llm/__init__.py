"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, an operator reads only
the `doc_id` and `text` columns, treats null text as an empty string, treats every row as a separate
document even if its id is null or duplicated, and returns empty output for empty input.
"""

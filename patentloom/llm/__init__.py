"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame and returns one row per input row, with additional columns.
Columns that it does not read pass through regardless of name, except that an output column overwrites an input column
of the same name. Empty input produces an empty result with the same output schema.
"""

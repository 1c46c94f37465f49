"""Operators that turn raw documents into training data for language models.

Each operator takes DataFrames and passes unrelated columns through; output columns overwrite input
columns of the same name. Rows are processed independently, so duplicate rows and duplicate or null
ids are preserved.
"""

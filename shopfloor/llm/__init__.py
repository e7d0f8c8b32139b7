"""Operators that turn raw documents, pages and conversations into training data.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each of them to a folder of tables. Nothing outside this subpackage uses it.
"""

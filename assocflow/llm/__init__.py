"""Operators that turn raw text documents into training data for language models.

Each module holds one operator and the job that applies it to a folder of tables.  Nothing
outside this subpackage imports it.
"""

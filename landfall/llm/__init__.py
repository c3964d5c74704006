"""Operators that turn raw text, pages and conversations into training data for language models.

Nothing else in the library depends on this package.
"""

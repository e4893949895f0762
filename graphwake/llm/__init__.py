"""Operators that turn a corpus into training data for language models.

Nothing else in the library imports this package.
"""

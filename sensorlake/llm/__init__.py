"""Operators that turn a raw document corpus into language-model training data.

Each module holds one operator with a DataFrame interface; ``jobs`` applies
them to stored tables. Nothing else in the library imports this package.
"""

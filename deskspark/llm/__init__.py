"""Operators that turn raw text into training data, and the queries built on them.

Nothing else in the library imports this subpackage.
"""

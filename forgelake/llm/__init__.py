"""Operators that turn raw text into training data, and their jobs.

Nothing outside this package imports it.
"""

"""Operators that turn a raw text corpus into training data.

Every operator takes DataFrames and returns DataFrames. Nothing else in the
library imports this subpackage.
"""

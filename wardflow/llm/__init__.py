"""Operators that prepare large text collections for language-model training.

Each module holds one operator on DataFrames; `queries` applies them to stored tables.
"""

"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its parameters,
and what it returns for nulls, empty texts, ties and repeated rows in its docstring.
"""

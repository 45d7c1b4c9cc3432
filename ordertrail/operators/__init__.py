"""Business operators: each takes raw or derived DataFrames and returns a DataFrame."""

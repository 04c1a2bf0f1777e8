"""Queries over the HR tables, each a function from DataFrames to a DataFrame."""

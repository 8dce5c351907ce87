"""Operators that turn DataFrames into DataFrames or models, independent of paths and tables."""

"""Analyses of the claims star schema. Each takes DataFrames or a ``Star`` and returns a DataFrame."""

"""Small statistical models of claims.

Every fit first aggregates the fact table by its input features. The fact table is therefore
scanned once, and the fitting iterations run only on the aggregated rows.
"""

"""Domain-agnostic DataFrame operators.

All operators handle data skew, where a single key accounts for a large fraction of the rows.
"""

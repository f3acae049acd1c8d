"""Reusable DataFrame operators: filters, keys, ordering, aggregation, checks."""

"""Reusable DataFrame operators: version selection, lookups, ranking, sampling, iteration."""

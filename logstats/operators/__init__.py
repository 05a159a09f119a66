"""Operators Spark has no single call for, built from DataFrame operations:
the address-range lookup join, top-k per group, chain merging and dedupe."""

"""Preparing text collections for language-model training.

Each module holds one operator with a general interface; ``queries`` applies
the operators to a folder of tables (``<folder>/<name>.parquet``).
"""

"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface; ``jobs`` runs
them over a folder of tables. Nothing else in the library imports this package.
"""

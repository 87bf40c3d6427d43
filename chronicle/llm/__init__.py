"""Operators that prepare text and vectors for training language models.

Each module holds one operator over any DataFrame, and one report that
applies it to the tables of a folder. Nothing else in ``chronicle`` imports
this package.
"""

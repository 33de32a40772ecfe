"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and can be used on its own; the
``run_*`` functions apply one operator with production parameters to the tables
of a data folder.
"""

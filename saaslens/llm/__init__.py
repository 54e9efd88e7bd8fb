"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and a ``run_*`` function of
(spark, data folder) that applies it to a whole table and returns a compact digest of the result.
"""

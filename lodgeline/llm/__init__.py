"""Preparation of text corpora for training language models.

Operators take DataFrames and return DataFrames; ``queries`` holds one function of
``(spark, source_root)`` per operator over the corpus tables. Functions that run in Python
on executors are imported there, so the package must be on the executors' path.
"""

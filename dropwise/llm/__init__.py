"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a job of
(spark, tables) that applies it to the corpus tables `documents`, `benchmark` and `labels`.
"""

"""Operators that prepare text for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames,
and a thin job ``name(spark, base)`` that applies it to the tables under a folder.
"""

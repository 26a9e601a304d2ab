"""Preparing text corpora for language-model training.

Each module holds one operator.  Operators take DataFrames and column names
and return DataFrames; ``queries`` applies them to the standard tables.
"""

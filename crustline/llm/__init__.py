"""Preparation of text corpora for language-model training.

Every module holds one operator on Spark DataFrames; ``jobs`` applies them to
the tables of a folder with production parameters.  Nothing outside this
subpackage imports it.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents or pages: a function
that takes and returns DataFrames, and a ``run_*`` job that applies it to a
whole corpus folder with production parameters.
"""

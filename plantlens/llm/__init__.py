"""Preparing text corpora and chat logs for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the tables of a
data folder.  Nothing outside this subpackage imports it.
"""

"""Preparing text corpora for language-model training: mixing, filtering, deduplication, search.

Every operator takes DataFrames with the columns named in its docstring, ignores further
columns and returns one row per input row unless it says otherwise.
"""

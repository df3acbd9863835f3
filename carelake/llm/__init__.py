"""Preparing text for language-model training: deduplication, filtering, packing and search.

Every module holds one operator as a function on DataFrames. ``jobs`` applies them to the
tables of a source folder with production settings. Nothing else in the library imports
this subpackage.
"""

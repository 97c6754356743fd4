"""Corpus preparation for language models: deduplication, counting, filtering, mixing and token files.

Every operator takes and returns DataFrames and reads whole tables. Nothing
else in the library imports this subpackage.
"""

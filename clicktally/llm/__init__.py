"""Preparing text for language-model training: duplicates, privacy, quality filters, formatting and mixing.

Operators take and return DataFrames. ``queries`` holds one function per job over a tables folder.
Nothing outside this subpackage depends on it.
"""

"""Prepare text corpora for language-model training: extract, filter, deduplicate, mix and encode.

Nothing else in the library depends on this subpackage.
"""

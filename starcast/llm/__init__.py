"""Prepare text corpora for language-model training: clean, deduplicate, mix and encode.

This package depends only on starcast's general helpers, and no other package imports it.
"""

"""Preparing text corpora for language-model training: deduplication, scoring, mixing, tokens and shards.

Nothing else in the library imports this package.
"""

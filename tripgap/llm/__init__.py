"""Prepare text corpora for language model training: filter, deduplicate, score, tokenize, search and archive.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""

"""Corpus preparation for language-model training: deduplication, filtering, scoring, tokens and packing.

Every operator takes a DataFrame of texts and returns a DataFrame. Extra
columns never matter: only the id and text columns named in the call are read.
Nulls count as empty texts. Each module's docstring states the method and what
it returns for odd input.
"""

"""Corpus preparation for language-model training.

Deduplication, filtering, extraction, tokenisation and packing of text
tables. Every operator takes DataFrames and column names; ``queries`` applies
them to a folder of input tables.
"""

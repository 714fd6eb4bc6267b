"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies each one to
the tables of a corpus folder.
"""

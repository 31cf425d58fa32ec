"""Preparation of text, web pages, chats and vectors for training language models.

Every operator takes and returns DataFrames; ``jobs`` runs them over the
Parquet tables of a folder. Nothing else in the library imports this package.
"""

"""Preparing text, embeddings and conversations for training language models.

Each module holds one operator that takes and returns DataFrames; `jobs` runs the
operators over a folder of tables.
"""

"""Preparing text corpora and embeddings for language-model training.

Each module holds one operation on a DataFrame of documents (or vectors);
``jobs`` applies them to a folder of tables.
"""

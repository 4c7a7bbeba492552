"""Operators that prepare text corpora and embeddings for training language models.

The package stands alone: nothing else in the library imports it.
"""

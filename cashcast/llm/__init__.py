"""Preparation of text corpora and embeddings for training language models.

Every operator takes DataFrames and parameters and returns a DataFrame; each
module says which input columns it reads and what nulls, empty texts, ties and
repeated rows lead to.
"""

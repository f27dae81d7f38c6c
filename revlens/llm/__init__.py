"""Operators that prepare text corpora, URLs, web archives and vectors for training language models."""

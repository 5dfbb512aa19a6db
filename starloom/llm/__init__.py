"""Operators for preparing text corpora, dialogues and embeddings as training data."""

"""Operators that clean, deduplicate, score and tokenise text corpora for training language models."""

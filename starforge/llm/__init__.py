"""Operators for preparing language-model training data: identify, filter, deduplicate,
score, tokenize and pack text documents."""

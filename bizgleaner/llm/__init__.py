"""Operators that turn a document store into language-model training data, and their jobs."""

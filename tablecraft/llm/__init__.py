"""Operators that prepare text, pages and vectors as language-model training data."""

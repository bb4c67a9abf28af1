"""Operators that prepare text, vectors and web archives as language-model training data."""

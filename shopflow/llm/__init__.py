"""Operators that clean, score, match and mix text documents for language-model training."""

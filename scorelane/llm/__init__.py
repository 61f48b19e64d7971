"""Operators that prepare large text and web corpora for language-model training."""

"""Operators that prepare text, embedding and chat corpora for language-model training."""

"""Operators that clean, measure and pack text corpora for language-model training."""

"""Operators that clean, label and mix text for language-model training."""

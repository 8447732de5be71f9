"""Operators for preparing language-model training text: tokenising, filtering, de-duplicating, searching."""

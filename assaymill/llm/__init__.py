"""Operators that turn a web-scale text corpus into language-model training data.

Nothing else in the library imports this package. See README.md in this directory for
what each operator does and how it scales.
"""

"""Operators for preparing language-model training corpora.

Every module takes a DataFrame with an id and a text column and returns a
DataFrame; ``jobs`` applies them to whole tables.
"""

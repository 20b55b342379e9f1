"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a string `text`, ignores other
columns regardless of their names, processes each text without truncation and returns an empty DataFrame for empty
input. Nothing outside this subpackage depends on it.
"""

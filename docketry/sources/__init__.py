"""Readers and writers.

A set of files is a DataFrame with one row per file: its relative `file_path` and either its content
(`file_bytes`) or its URI (`file_uri`). Jobs handle files embedded in a table and standalone files the same way.
"""

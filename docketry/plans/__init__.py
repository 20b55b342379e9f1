"""Batch jobs. Each job chains operators, writes and validates its output, and reports the results."""

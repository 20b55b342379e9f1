"""Structured Streaming versions of the ingestion jobs.

No job uses a watermark: deliveries can arrive weeks late and must still be processed, so state is never evicted.
State holds only keys and counters, never full records.
"""

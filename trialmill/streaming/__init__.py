"""Structured Streaming queries for the loading, cleaning and scoring jobs.

No query uses a watermark, so late data is never dropped. Deduplication checks the target table rather than a state
store, so memory does not grow with history and duplicates are combined before the shuffle.
"""

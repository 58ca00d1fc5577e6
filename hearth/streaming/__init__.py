"""Incremental versions of the ingestion, cleaning and merge steps as checkpointed streams.

Each appended table has its own stream and checkpoint; streams use ``availableNow`` triggers, so a
run processes everything that has arrived and stops, and the next run resumes after the last
committed micro-batch.
"""

"""Structured Streaming jobs: raw ingest, family refresh, daily refresh, windows, dedup, upsert.

Streams run with ``trigger(availableNow=True)``: each run consumes what is
available, checkpoints source progress, and stops, so a daily job resumes
where the last run stopped without loss or repeats.
"""

"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame (Kafka or a Parquet
folder standing in for a topic), a sink location and a checkpoint location,
and returns the running query.  Restarting with the same checkpoint resumes
from the saved offsets, watermark and state.
"""

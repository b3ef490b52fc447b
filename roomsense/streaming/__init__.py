"""Structured Streaming pipelines (``pipelines``) and the jobs that run them over a data folder (``jobs``)."""

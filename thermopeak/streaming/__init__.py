"""Structured Streaming jobs.

Each ``run_*`` function takes source, output and checkpoint locations, resumes from the checkpoint
if one exists, and returns its query. See ``runner.StreamConfig`` for how long it runs.
"""

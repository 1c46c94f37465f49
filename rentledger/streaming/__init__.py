"""Structured Streaming jobs that ingest tables and feeds from files in landing directories.

Each job stores its checkpoint under its target, so a restart resumes where the last run stopped.
By default a job processes all available files and returns; see :class:`~.deliveries.Pace`.
"""

"""Structured Streaming jobs.

Each run processes the data that has arrived since the last run with the same output directory,
then returns the job's output table. An interrupted job resumes from its checkpoint.
"""

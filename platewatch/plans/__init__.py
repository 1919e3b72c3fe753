"""Batch jobs that read, transform and commit stored tables."""

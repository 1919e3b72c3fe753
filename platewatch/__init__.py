"""Spark jobs that turn crawled pages of vehicle comments into a report table and analyse it."""

__version__ = "0.1.0"

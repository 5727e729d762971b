"""Spark pipelines that turn scraped exam result pages and record logs into reports, quality checks and statistics."""

__version__ = "0.1.0"

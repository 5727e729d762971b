"""Structured Streaming jobs that incrementally update logs, reports and monitoring tables."""

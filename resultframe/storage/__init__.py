"""Scratch storage for intermediate data, and atomic publishing of job output."""

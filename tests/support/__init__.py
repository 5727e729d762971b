"""Test data and simple, unoptimized single-process reference implementations of the jobs."""

"""End-to-end batch jobs that read input data and write logs, tables and reports."""

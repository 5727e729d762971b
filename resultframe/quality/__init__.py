"""Data quality checks on the archive: invalid and duplicate records, changed results, gaps and identity conflicts."""

"""Derive records, request outcomes and retry ranges from requested ticket ranges and scraped pages."""

"""Analytics on archived exam results: GPAs, ranks, pass rates, retakes and subject correlations."""

"""Column expressions and scalar helpers for parsing markup and malformed JSON."""

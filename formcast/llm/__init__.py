"""Operators that prepare text for training language models: quality, duplicates, leaks, mixing, personal data."""

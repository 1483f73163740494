"""Operators for preparing text corpora: deduplication, filtering, mixing, scoring and encoding."""

"""Operators for preparing text corpora at scale: deduplication, filtering, mixing and tokenizing."""

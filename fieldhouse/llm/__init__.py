"""Operators that prepare text corpora for training: privacy, filtering, deduplication, scoring and mixing."""

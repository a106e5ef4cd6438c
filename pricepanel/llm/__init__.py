"""Operators that prepare text corpora for training: deduplication, filtering, scanning and packing."""

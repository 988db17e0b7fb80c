"""Preparing text corpora for training: cleaning, filtering, deduplication, scanning and packing."""

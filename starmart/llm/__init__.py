"""Preparation of text corpora for model training: scan, filter, deduplicate, mix and encode."""

"""Preparation of text corpora for model training: scoring, deduplication, privacy, mixing, packing and storage."""

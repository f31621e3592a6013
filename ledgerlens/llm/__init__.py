"""Preparing text corpora for model training: extraction, quality, de-duplication, mixing, packing."""

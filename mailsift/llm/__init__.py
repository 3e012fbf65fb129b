"""Preparation of text corpora for language-model training: filters, deduplication, mixing, packing, archives."""

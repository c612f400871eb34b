"""Prepare a text corpus for training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package.
"""

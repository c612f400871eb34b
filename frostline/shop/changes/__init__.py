"""Batch and streaming change data capture (CDC) for the relational orders."""

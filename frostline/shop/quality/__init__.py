"""Reconciliation checks across the source, landing zone and archive."""

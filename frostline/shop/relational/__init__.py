"""Archiving of the relational orders: initial load and daily windows."""

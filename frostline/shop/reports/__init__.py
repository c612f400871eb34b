"""Analytics and audit reports over the archive."""

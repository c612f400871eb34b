"""Orders from the document store's snapshot and change log."""

"""Orders from the key-value store's full and incremental exports."""

"""Archive verification, source purges and restores for orders."""

"""Restartable jobs that combine sources, operators and plans, and modify stored data."""

"""Archive planning: entities, time windows, watermarks and the batch lifecycle."""

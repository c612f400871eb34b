"""Data sources and sinks: databases, export directories, day-partitioned tables and the control log."""

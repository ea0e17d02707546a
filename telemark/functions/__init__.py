"""Column-to-column helpers: event time, array transforms and user functions."""

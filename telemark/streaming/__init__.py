"""Structured Streaming sources, sinks and stateful operators for activity events."""

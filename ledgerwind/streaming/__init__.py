"""Streaming sinks and helpers to start, monitor and stop streaming queries."""

"""Structured Streaming jobs. Each one can be stopped and restarted from its checkpoint."""

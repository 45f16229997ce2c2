"""Structured Streaming jobs. Each can be stopped at any point and restarted from its checkpoint."""

"""Structured Streaming consumers that keep result tables up to date."""

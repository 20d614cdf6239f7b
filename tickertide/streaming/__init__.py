"""Structured Streaming jobs and the inbox folders that feed them."""

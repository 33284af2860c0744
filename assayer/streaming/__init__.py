"""Structured Streaming jobs that keep measures current as a feed arrives."""

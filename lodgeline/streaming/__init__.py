"""Structured Streaming jobs over a landing folder of booking files."""

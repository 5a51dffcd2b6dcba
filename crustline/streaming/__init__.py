"""Structured Streaming jobs over delivered sales files."""

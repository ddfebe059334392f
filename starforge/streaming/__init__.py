"""Structured Streaming jobs that load arrival records incrementally."""

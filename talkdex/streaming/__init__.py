"""Structured Streaming jobs that process files as they arrive in landing folders."""

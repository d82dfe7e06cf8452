"""Structured Streaming jobs: birth loads and registry pages as they arrive."""

"""Structured Streaming jobs that keep nested documents current."""

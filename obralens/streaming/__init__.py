"""Structured Streaming jobs over landing files and the feed of monitoring reports."""

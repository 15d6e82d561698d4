"""Structured Streaming jobs over a folder of arriving delivery files."""

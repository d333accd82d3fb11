"""Continuous loading of the sales fact with Structured Streaming."""

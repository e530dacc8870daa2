"""Structured Streaming jobs over the monthly report feed."""

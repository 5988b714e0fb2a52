"""Structured Streaming jobs over the rating log and the raw export."""

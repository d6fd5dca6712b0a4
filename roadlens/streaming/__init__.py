"""Structured Streaming jobs over status events and landing crash rows."""

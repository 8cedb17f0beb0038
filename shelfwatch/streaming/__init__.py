"""Structured Streaming jobs whose tables stay correct despite late or duplicate rows."""

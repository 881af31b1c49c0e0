"""Structured Streaming jobs over the fact table as it arrives."""

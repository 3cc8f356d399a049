"""Structured Streaming jobs over arriving lookup results and page fetches."""

"""Structured Streaming queries over input folders of rides and forecast requests."""

"""Persisted tables that are updated incrementally from batches of rides or requests, without rescanning history."""

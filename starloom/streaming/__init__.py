"""Structured Streaming versions of the loads, safe to stop and restart."""

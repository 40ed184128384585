"""Structured Streaming jobs whose results are independent of batching, arrival order and restarts."""

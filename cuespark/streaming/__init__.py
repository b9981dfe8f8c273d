"""Structured Streaming jobs over subtitle deliveries as they arrive."""

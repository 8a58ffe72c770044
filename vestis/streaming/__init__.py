"""Structured Streaming jobs over the purchase-line feed."""

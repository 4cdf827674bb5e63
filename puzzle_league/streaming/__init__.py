"""Structured Streaming jobs over live message deliveries."""

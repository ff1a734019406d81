"""Structured Streaming jobs over the live shot feed, file deliveries and logged forecasts."""

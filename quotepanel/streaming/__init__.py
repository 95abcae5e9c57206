"""Structured Streaming jobs over the candle delivery feed."""

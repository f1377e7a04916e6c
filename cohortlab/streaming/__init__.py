"""Structured Streaming jobs that keep curated tables current as deliveries arrive."""

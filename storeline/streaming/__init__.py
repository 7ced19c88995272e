"""Structured Streaming jobs: run files loaded as they arrive, dimensions kept
current, daily sales emitted as days complete, running stock per product."""

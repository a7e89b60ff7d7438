"""Structured Streaming jobs. Each micro-batch publishes a version; late data is never dropped."""

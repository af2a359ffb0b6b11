"""Structured Streaming jobs. Each one either processes all available data and stops, or runs continuously."""

"""Structured Streaming jobs: continuous staging and live revenue."""

"""Continuous loading with Structured Streaming, applying the batch load patterns to each micro-batch."""

"""Structured Streaming jobs over the transaction and payment feeds."""

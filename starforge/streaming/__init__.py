"""Structured Streaming loads whose progress lives in a checkpoint."""

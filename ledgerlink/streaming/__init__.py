"""Structured Streaming jobs that keep reconciliation tables current."""

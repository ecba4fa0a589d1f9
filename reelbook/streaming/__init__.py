"""Structured Streaming jobs that keep the ledger and its snapshots current."""

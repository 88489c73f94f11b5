"""Structured Streaming jobs that keep the ledger current as order lines arrive."""

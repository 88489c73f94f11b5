"""Readers and writers: stored ledger tables, landing CSV text and JDBC."""

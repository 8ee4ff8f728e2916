"""Structured Streaming versions of ingestion, balances, posting, transfers and alerts."""

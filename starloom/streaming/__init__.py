"""Incremental jobs on Structured Streaming: exact first arrivals of the sales feed, the fact
appended from them, running aggregates, new customer versions and manufacturer updates."""

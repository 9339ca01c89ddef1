"""Structured Streaming jobs that incrementally update tables from baskets, scans and carts."""

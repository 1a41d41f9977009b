"""Structured Streaming jobs that keep stored tables up to date as rows and downloads arrive."""

"""Structured Streaming jobs that keep stored tables current as payments and edits arrive."""

"""Incremental merges that run under Structured Streaming."""

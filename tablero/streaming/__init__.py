"""Incremental jobs on Structured Streaming: landing raw logs and keeping monthly tables current."""

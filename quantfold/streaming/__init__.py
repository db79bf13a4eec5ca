"""Structured Streaming jobs that keep stored tables current from landed responses."""

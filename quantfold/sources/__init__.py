"""Typed scans of stored tables and decoders for landed exchange responses."""

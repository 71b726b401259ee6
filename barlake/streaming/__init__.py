"""Structured Streaming jobs that keep the lake current as bronze objects land."""

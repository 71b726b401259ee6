"""Readers and writers: the landed bronze objects, the silver and gold lake layers, input tables."""

"""Structured Streaming jobs for journal lines and the registry change feed."""

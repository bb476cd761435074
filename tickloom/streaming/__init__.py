"""Structured Streaming jobs. Each one resumes from its checkpoint and writes exactly once."""

"""Structured Streaming jobs: the same rules kept current as landing records stream in."""

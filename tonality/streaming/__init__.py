"""Structured Streaming jobs: continuous preparation, scoring, daily counts and run monitoring."""

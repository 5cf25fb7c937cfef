"""Structured Streaming jobs: decoding message logs and windowed counts."""

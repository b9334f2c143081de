"""Structured Streaming jobs: tick closes, the live quote board, streamed advice."""

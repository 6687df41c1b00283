"""Structured Streaming jobs: the feed relay and the topic summarizer."""

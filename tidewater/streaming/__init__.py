"""Streaming: file topics, replay-safe sinks and streaming jobs."""

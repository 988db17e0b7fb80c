"""Structured Streaming: sources, the multi-flow runner and buffered stream joins."""

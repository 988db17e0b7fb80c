"""Decoding of raw change messages: envelopes, custom JSON, and the raw-message archive."""

"""Structured Streaming versions of collection and monitoring over landing payloads."""

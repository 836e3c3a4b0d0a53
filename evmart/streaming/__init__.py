"""Incremental jobs over registration files as they arrive (Structured Streaming)."""

__all__ = [
]

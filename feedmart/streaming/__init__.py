"""Structured Streaming forms of the loads and marts.

Each job reads landed files as a stream, checkpoints its progress in the
shared checkpoint folder and, once all input is processed, leaves the same
result as its batch counterpart, across micro-batches, stops and restarts.
"""

__all__ = [
]

"""Structured Streaming jobs. Each converges to its batch equivalent, however late data arrives.

Readings can arrive weeks late and must still be counted, which rules out a watermark. Without one,
Spark's state store would grow without bound. Jobs with large state therefore persist it in tables
and use the batch ID to apply each micro-batch exactly once.
"""

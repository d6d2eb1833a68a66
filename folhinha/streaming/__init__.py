"""Structured Streaming jobs that incrementally update saved tables.

Each takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller adds a checkpoint
location and a trigger. No job sets a watermark, because late data must never be dropped.
"""

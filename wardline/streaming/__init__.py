"""Structured Streaming versions of the event rules and live boards.

Each stream reads a table folder as a file stream, keeps its state and
progress in a checkpoint, and writes to a sink that tolerates replays: either
Spark's file sink (exactly-once through its commit log) or a batch log whose
per-batch outputs are committed attempts, so a micro-batch replayed after a
restart never counts twice.
"""

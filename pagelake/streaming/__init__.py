"""Structured Streaming versions of the pipeline: bronze files and response lines as they arrive.

Every stream checkpoints its progress (``checkpointLocation``), so a restart
neither loses nor repeats input, and its final tables equal what the batch
jobs give over the same input.
"""

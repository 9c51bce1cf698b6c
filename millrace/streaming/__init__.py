"""Structured Streaming jobs: the batch jobs kept current as input arrives.

Every job reads a landing folder with a file source, keeps its progress in a
checkpoint folder and writes output that a replayed micro-batch cannot
duplicate, so a stop and restart neither loses nor repeats input.
"""

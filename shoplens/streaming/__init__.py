"""Structured Streaming versions of the jobs: the same operators on streaming DataFrames."""

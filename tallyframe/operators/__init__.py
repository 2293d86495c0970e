"""Aggregations, sketches and merges shared by the jobs."""

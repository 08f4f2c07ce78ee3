"""Batch jobs that wire operators to stored tables."""

"""Readers for scheduler extracts and storage for mart tables."""

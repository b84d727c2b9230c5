"""Readers for the raw feeds and stored tables."""

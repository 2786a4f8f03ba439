"""Merge monthly price releases, track their history and incrementally refresh derived tables."""

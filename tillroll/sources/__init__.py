"""Readers and writers: stored tables, the feed CSV export and change messages."""

"""Readers and writers: the raw feed, day folders, tab-separated text and tables."""

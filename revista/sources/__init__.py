"""Readers and writers: source tables, the review lake, delivered files, reports."""

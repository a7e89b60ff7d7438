"""Bulk queries and rewrites of a stored graph, implemented as DataFrame transformations."""

"""Bulk writes. Each takes a graph and a DataFrame of calls and returns a change set to publish."""

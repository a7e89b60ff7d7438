"""Readers and writers for quads and graphs."""

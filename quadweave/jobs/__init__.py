"""End-to-end jobs that take inputs and locations, publish atomically and are safe to rerun."""

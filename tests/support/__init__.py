"""Pure-Python reference implementations and small datasets shared across tests."""

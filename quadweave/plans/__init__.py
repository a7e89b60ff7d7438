"""DataFrame utilities that keep query plans small and mitigate data skew."""

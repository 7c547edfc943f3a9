"""streaming queries."""

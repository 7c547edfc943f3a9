"""plans queries."""

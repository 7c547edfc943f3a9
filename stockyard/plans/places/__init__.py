"""places queries."""

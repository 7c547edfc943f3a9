"""shifts queries."""

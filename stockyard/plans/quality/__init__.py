"""quality queries."""

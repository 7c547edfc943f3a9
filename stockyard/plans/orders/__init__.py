"""orders queries."""

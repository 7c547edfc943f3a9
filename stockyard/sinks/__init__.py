"""Sinks: versioned full refresh and exactly-once append snapshots."""

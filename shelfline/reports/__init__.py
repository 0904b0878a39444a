"""Dashboard reports on the snapshot table."""

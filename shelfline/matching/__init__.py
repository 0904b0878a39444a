"""Entity resolution and similarity matching for catalog entries."""

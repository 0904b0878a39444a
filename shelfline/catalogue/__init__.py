"""Tables derived from the daily snapshots: the title dimension, its history and its tags."""

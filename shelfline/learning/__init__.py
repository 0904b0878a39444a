"""Models for imputing missing catalogue values and clustering titles."""

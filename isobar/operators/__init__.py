"""DataFrame operators over station readings."""

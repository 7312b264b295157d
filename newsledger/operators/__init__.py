"""DataFrame transformations that do not publish to any table."""

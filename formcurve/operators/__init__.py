"""DataFrame transformations that do not read files or depend on the current time."""

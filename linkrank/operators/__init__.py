"""DataFrame transformations used to build a ranking."""

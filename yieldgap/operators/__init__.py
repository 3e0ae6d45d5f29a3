"""DataFrame transformations, each of which processes any number of indices at once."""

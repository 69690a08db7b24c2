"""DataFrame transformations and the models they train."""

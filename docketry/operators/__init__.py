"""DataFrame transformations. They only write to scratch tables."""

"""DataFrame transformations for each step of a holdout measurement."""
